"""Properties: title case agrees with Python's, and partitioning never changes a report."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlint.functions.text import title_case
from ledgerlint.plans.validation import judged_referrals
from ledgerlint.sources.catalog import read_tables
from tests.compare import normalised

# Letters of several scripts and cases, digits, punctuation and spaces. The Greek
# sigma is left out: its final form depends on context beyond a run of letters.
ALPHABET = "abcxyzABCXYZéÉüÜßçÇİıñÑøØǆǅǄ日本ДдЖж'-_ 1 9.,"


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=16), min_size=1, max_size=40))
def test_title_case_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == [t.title() for t in texts]


def test_repartitioning_changes_nothing(spark, data_root):
    tables = read_tables(spark, f"{data_root}/odd")
    reshuffled = {name: df.repartition(7) for name, df in tables.items()}
    columns = ["referral_id", "referral_details_id", "transaction_id_final", "is_business_logic_valid"]
    a = judged_referrals(tables).select(*columns).collect()
    b = judged_referrals(reshuffled).select(*columns).collect()
    assert normalised(a) == normalised(b)
