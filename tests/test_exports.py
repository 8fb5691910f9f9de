"""Export steps of the jobs: files written where asked, in the expected form."""

import csv
import glob
import os

from trialscope.plans import cohort, sponsors


def _csv_rows(folder):
    """The header and the rows of all files of a folder, each of which has the header."""
    header, rows = None, []
    for path in sorted(glob.glob(os.path.join(folder, "*.csv"))):
        with open(path, newline="") as f:
            first, *rest = csv.reader(f)
        assert header in (None, first)
        header = first
        rows += rest
    return [header, *rows]


def test_review_queue_csv_writes_na(spark, data_dir, scratch):
    out = f"{scratch}/queue"
    queue = cohort.comparator_review_export_job(spark, f"{data_dir}/sf0.001", out=out)
    rows = _csv_rows(out)
    assert rows[0] == queue.columns
    assert len(rows) - 1 == queue.count()
    nulls = queue.where("a is null").count()
    assert sum(1 for r in rows[1:] if r[3] == "NA") == nulls


def test_sponsor_requests_csv_holds_every_sponsor(spark, data_dir, scratch):
    out = f"{scratch}/requests"
    table = sponsors.sponsor_requests_job(spark, f"{data_dir}/sf0.001", out=out)
    header, *rows = _csv_rows(out)
    assert header == table.columns and len(rows) == table.count()


def test_legend_is_one_line(spark, data_dir, scratch):
    out = f"{scratch}/legend"
    legend = sponsors.code_legend_job(spark, f"{data_dir}/sf0.001", out=out).first().legend
    text = "".join(open(p).read() for p in glob.glob(f"{out}/part-*"))
    assert text.strip() == legend and text.count("\n") == 1


def test_policy_matrix_wide_csv(spark, data_dir, scratch):
    out = f"{scratch}/matrix"
    matrix = sponsors.sponsor_policy_matrix_job(spark, f"{data_dir}/sf0.001", out=out)
    rows = _csv_rows(out)
    codes = sorted({r.atc_5 for r in matrix.collect()})
    assert rows[0] == ["sponsor_policy", "names", *codes]
