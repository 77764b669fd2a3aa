"""Properties over random key bags (nulls and repeats included): missing rows, load
progress and bag differences agree with brute force, and resuming restores the lake's
keys."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeferry.operators import resume

keys_st = st.lists(st.one_of(st.none(), st.integers(0, 6)), max_size=12)


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "k bigint")


def bag(df):
    return Counter(r[0] for r in df.collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lake_keys=keys_st, target_keys=keys_st)
def test_resume_operators_match_brute_force(spark, lake_keys, target_keys):
    lake, target = frame(spark, lake_keys), frame(spark, target_keys)
    t_set = set(target_keys)
    l_set = set(lake_keys)
    assert bag(resume.missing_rows_null_safe(lake, target, "k")) == Counter(k for k in lake_keys if k not in t_set)
    assert bag(resume.missing_rows(lake, target, "k")) == Counter(
        k for k in lake_keys if k is not None and k not in {t for t in target_keys if t is not None})
    assert bag(resume.missing_rows_bag(lake, target, ["k"])) == Counter(lake_keys) - Counter(target_keys)
    r = resume.load_progress(lake, target, "k", "t").first()
    assert r["expected_rows"] == len(lake_keys) and r["loaded_rows"] == len(target_keys)
    assert r["missing_rows"] == sum(1 for k in lake_keys if k not in t_set)
    assert r["extra_rows"] == sum(1 for k in target_keys if k not in l_set)
    restored = target.unionByName(resume.missing_rows_null_safe(lake, target, "k"))
    assert set(bag(restored)) >= l_set
    again = resume.missing_rows_null_safe(lake, restored, "k")
    assert again.count() == 0
