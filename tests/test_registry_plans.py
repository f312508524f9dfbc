from tests.support import executed_plans, session_settings
from tests.test_plans import NO_BROADCAST, get_shuffle_keys
from wardledger.sources.tables import read_raw
from wardledger.streaming import registry


def test_claims_are_deduplicated_and_sorted_in_one_shuffle(
    spark, small_dir, tmp_path, monkeypatch
):
    patients, claims = (
        read_raw(spark, small_dir, name) for name in ("patients", "claims")
    )
    monkeypatch.setattr(registry, "read_registry", lambda *_: patients)
    with session_settings(spark, NO_BROADCAST), executed_plans(spark) as plans:
        registry._classify_claims(claims, str(tmp_path), 0)
    shuffles = get_shuffle_keys(plans, r"\w+partitioning\(.*claim_id")
    assert sum("charge_amount" in columns for columns in shuffles) == 1
