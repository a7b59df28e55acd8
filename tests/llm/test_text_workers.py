"""Text operators run where the workers cannot import the package."""

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from tessella.session import local_session
from tessella.llm import jobs
spark = local_session(cores=2, shuffle_partitions=2)
for job in (jobs.score_toxic_documents, jobs.score_documents_with_ngrams, jobs.judge_documents, jobs.find_leaked_items,
            jobs.archive_pages, jobs.resample_documents, jobs.encode_documents):
    print("rows", job(spark, {data!r}).count())
"""


def test_text_jobs_run_where_workers_cannot_import_the_package(data_root):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=REPO, data=os.path.join(data_root, "sf0.001"))],
                         cwd=tempfile.mkdtemp(prefix="tessella-elsewhere-"), env=env, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-3000:]
    assert sum(line.startswith("rows") for line in out.stdout.splitlines()) == 7
