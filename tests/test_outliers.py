"""Performance regression tests for outlier scoring."""

import re

from tablewatch.models.outliers import score_observations
from tests.builders import make_log_df, observation

# The JVM does not JIT-compile methods larger than this many bytes.
JIT_HUGE_METHOD_LIMIT = 8000


def test_scoring_codegen_stays_within_jit_method_limit(spark, configure, capsys):
    configure("spark.sql.adaptive.enabled", False)
    score_observations(
        make_log_df(spark, [observation("a", hour, size_mb=hour) for hour in range(5)])
    ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= JIT_HUGE_METHOD_LIMIT
