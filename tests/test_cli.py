import os
import tempfile

from ludex.__main__ import main


def test_runs_a_job_to_parquet(spark, medium_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="ludex-cli-"), "shares")
    assert main(["monthly_share_of_hours", medium_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
