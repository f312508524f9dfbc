import random
from os.path import commonprefix

from pyspark.sql import functions as F
from pyspark.sql.functions import array

from tests.support import make_df, rows
from wardledger.llm.suffixes import rank_suffixes


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(0)
    long_seq = rng.choices(range(3), k=140)
    sequences = [
        long_seq,
        long_seq[:100] + [2, 2],
        long_seq[30:94],
        [0] * 65,
        [0, 1] * 40,
        [1],
        [0] * 8,
        [1],
    ]
    data = [
        (seq_id, offset, symbol, len(sequence) - offset)
        for seq_id, sequence in enumerate(sequences)
        for offset, symbol in enumerate(sequence)
    ]
    symbols = make_df(spark, "number int, at int, symbol long, length int", data)
    ranked = rank_suffixes(symbols, ["number"], "at")
    suffix_array = ranked.suffix_array(first=F.min(array("number", "at")))
    actual = [
        (tuple(sequences[seq_id][offset:]), lcp)
        for _, (seq_id, offset), lcp in rows(
            suffix_array.rows, *suffix_array.order, "first", "lcp"
        )
    ]
    suffixes = sorted(
        {tuple(sequences[seq_id][offset:]) for seq_id, offset, *_ in data}
    )
    pairs = zip(suffixes, [*suffixes[1:], ()], strict=True)
    assert actual == [
        (suffix, len(commonprefix([suffix, next_suffix])))
        for suffix, next_suffix in pairs
    ]
