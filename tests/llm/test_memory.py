import os
import tracemalloc
from pathlib import Path

import pyarrow as pa

from tests.llm import by_hand
from tests.support import rows
from wardledger.llm import encoding


def test_fallback_tokenizer_is_loaded_only_for_long_chunks():
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], encoding.DEFAULT_TOKENIZER)
    encoder = encoding.ChunkEncoder(tokenizer_path.read_text(encoding="utf-8"))
    for text, expect_loaded in [("one two three", False), ("one " + "ab" * 200, True)]:
        assert list(encoder.encode(pa.array([text])).ids()[0]) == list(
            by_hand.token_ids(text)
        )
        assert ("_tokenizer" in vars(encoder)) == expect_loaded


def test_encoding_peak_memory_is_bounded(spark):
    def measure_peak_bytes(batch, encoder):
        tracemalloc.start()
        encoder.forget()
        encoder.encode(batch["text"]).ids()
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return {"peak": [peak]}

    df = spark.range(500, numPartitions=1).selectExpr("repeat('one two ', 600) AS text")
    assert max(rows(encoding.map_with_encoder(df, measure_peak_bytes, "peak long"))) < (
        50 << 20,
    )
