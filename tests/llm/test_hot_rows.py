"""Data skew tests: a heavily duplicated row must not be processed by a single task."""

import pytest

from relaylens.llm.license_texts import LICENSE_TEMPLATES
from relaylens.llm.licenses import scan_licenses
from relaylens.llm.substring_dedup import find_repeats
from relaylens.session import scoped_settings
from tests.llm.corpus import documents, generate_text

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.mark.parametrize("operator", [find_repeats, scan_licenses])
def test_uses_skew_join_for_heavily_duplicated_rows(spark, operator):
    text = f"{generate_text(1, 30)} {min(LICENSE_TEMPLATES, key=len)}"
    rows = [(n, text) for n in range(6)] + [(None, text)] * 20_000
    with scoped_settings(spark, SKEW_JOIN_CONF):
        result_df = operator(documents(spark, rows))
        assert len(result_df.collect()) == len(rows)
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()
