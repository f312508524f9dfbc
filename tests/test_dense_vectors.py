import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, SparseVector

from tests.blocked import make_synthetic_master
from tests.support import rows
from wardledger.models.features import FeatureSpec


@pytest.mark.parametrize(
    ("departments", "kind"), [(40, DenseVector), (200, SparseVector)]
)
def test_scoring_and_training_feature_vectors_match(spark, departments, kind):
    spec = FeatureSpec.fit(make_synthetic_master(spark, 300, departments))
    scoring_df = make_synthetic_master(spark, 300, departments + 5)
    actual, expected = (
        rows(encode(scoring_df).select("claim_id", vector_to_array("features")))
        for encode in (spec.with_values, spec.with_vector)
    )
    assert actual == expected
    assert isinstance(spec.with_values(scoring_df).first().features, kind)
