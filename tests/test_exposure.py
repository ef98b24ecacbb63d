"""POI scoring against a brute-force haversine join with no tiles."""

from pyspark.sql import functions as F

from tessera.plans import exposure as P
from tests.helpers import assert_same_rows, duck_rows, reference_sql


def test_poi_exposure_matches_brute_force(spark, sf01):
    got = P.poi_exposure(spark, sf01).collect()
    assert_same_rows(got, duck_rows(sf01, reference_sql("poi_exposure")))


def test_total_exposure_equals_pair_count(spark, sf01):
    total = P.total_exposure(spark, sf01).collect()[0][0]
    assert total == P.radius_join(spark, sf01).count()
    assert total == P.poi_exposure(spark, sf01).agg(F.sum("signal_count")).collect()[0][0]
