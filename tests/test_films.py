"""Film rankings: both genders against SQL, order included; stored folders hold the rankings."""

import pytest

from cadence.plans import films
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("gender", ["MALE", "FEMALE"])
def test_ranking_matches_sql(spark, medium, gender, tmp_path):
    df = films.top_stars(spark, medium, gender=gender, out_dir=str(tmp_path / "out"))
    assert_matches_sql(df, films._top_stars_sql(gender), medium, ordered=True)
    stored = spark.read.schema("star string, count bigint").options(sep="\t").csv(str(tmp_path / "out" / gender.lower()))
    assert stored.count() == df.count()
