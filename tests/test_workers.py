"""Python-side kernels must run on workers that cannot import this package.

A cluster's Python workers usually do not have the library installed, so
every function shipped to them is pickled by value. The job below runs in a
fresh process started outside the repository, with the package reachable
only from the driver's ``sys.path``.
"""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {repo!r})
    from pyspark.sql import SparkSession
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", {ckpt!r})
             .getOrCreate())
    from sharelens.plans import jobs
    tables = {tables!r}
    assert jobs.read_workbooks(spark, tables).count() > 0
    assert jobs.cluster_actors(spark, tables).count() > 0
    assert jobs.silhouette_sampled(spark, tables).count() == 1
    assert jobs.shap_summary(spark, tables).count() > 0
    print("WORKERS-OK")
    """
)


def test_kernels_run_without_the_package_on_workers(data_dir):
    work = tempfile.mkdtemp(prefix="sharelens-workers-")
    script = SCRIPT.format(repo=REPO, ckpt=os.path.join(work, "ckpt"), tables=os.path.join(data_dir, "sf0.001"))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", script], cwd=work, env=env, capture_output=True, text=True, timeout=900
    )
    assert "WORKERS-OK" in done.stdout, done.stderr[-3000:]
