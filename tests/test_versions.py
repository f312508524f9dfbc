from tests.support import executed_plans, session_settings
from tests.test_plans import NO_BROADCAST, get_shuffle_keys
from wardledger.jobs.closing import YearEndSnapshotStore


def test_year_end_snapshots_share_one_claim_id_shuffle(spark, small_dir, tmp_path):
    store = YearEndSnapshotStore(spark, str(tmp_path))
    with session_settings(spark, NO_BROADCAST), executed_plans(spark) as plans:
        store.close_years(small_dir)
    shuffles = get_shuffle_keys(plans, r"hashpartitioning\(claim_id")
    assert len(store.closed_years()) > 1
    assert sum("charge_amount" in columns for columns in shuffles) == 1
