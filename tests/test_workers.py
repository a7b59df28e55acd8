"""Executors need no installed copy of the library: a job using every kind of
Python task code (pandas UDF, mapInPandas kernels, broadcast models) runs in a
process whose workers cannot import the package."""

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from tessella.session import local_session
from tessella.plans import scoring, image_jobs
spark = local_session(cores=2, shuffle_partitions=2)
print("vectors", scoring.score_vectors_mlp(spark, {data!r}).count())
print("images", scoring.score_images_cnn(spark, {data!r}).count())
print("pool", image_jobs.max_pool2d(spark, {data!r}).count())
"""


def test_jobs_run_where_workers_cannot_import_the_package(data_root):
    data = os.path.join(data_root, "sf0.001")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    cwd = tempfile.mkdtemp(prefix="tessella-elsewhere-")
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=REPO, data=data)], cwd=cwd, env=env,
                         capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-3000:]
    lines = dict(line.split() for line in out.stdout.splitlines() if line.split()[0] in ("vectors", "images", "pool"))
    assert int(lines["vectors"]) > 0 and int(lines["images"]) > 0 and int(lines["pool"]) > 0
