"""Import of edited review files. All files and decisions are made up for the tests."""

import csv
import os

import pytest

from trialscope.plans import cohort
from trialscope.sources.files import write_csv
from trialscope.sources.reviewed import UnexpectedColumns, import_reviewed_files

NASTY = [' outer spaces ', 'a "quoted" word', 'back\\slash \\" and \\n', 'two\nlines', 'dos\r\nlines', 'comma, semicolon;',
         "Ünïcode 漢字", "'", '"', '\\', 'tab\t', '#hash', '""', ',', 'NA ', 'na', ' ', '\n']


def _file(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows(lines)
    return path


def test_text_comes_back_unchanged_from_our_own_exports_and_others(spark, scratch):
    rows = [(f"name {i}", text, None if i % 2 else text) for i, text in enumerate(NASTY)]
    own = write_csv(spark.createDataFrame(rows, "name string, mechanism string, note string"), f"{scratch}/own")
    other = _file(scratch, "other.csv", [("note", "mechanism", "name"), *((n or "NA", m, s) for s, m, n in rows)])
    want = {("mechanism", s, m, None, n) for s, m, n in rows}
    for k, path in enumerate([own, other, [own, other]]):
        decisions, aside = import_reviewed_files(spark, {"mechanism": path}, f"{scratch}/out{k}")
        assert {tuple(r) for r in decisions.collect()} == want and decisions.count() == len(want)
        assert aside.count() == 0


def test_unusable_lines_are_set_aside_with_the_reason(spark, scratch):
    path = _file(scratch, "c.csv", [
        ("nct_id", "a", "arms_looked_up", "official_title"), ("T1", "placebo", "3", "x"), ("T1", "Drug B", "3.0", "x"),
        ("", "placebo", "2", "x"), ("NA", "placebo", "2", "x"), ("T2", "placebo", "two", "x"), ("T3", "placebo", "2.5", "x"),
        ("T4", "placebo"), ("T5", "placebo", "2", "x", "y"), ("T6", "", "NA", ""), ("T7", "a", "99999999999", "")])
    decisions, aside = import_reviewed_files(spark, {"comparator": path}, f"{scratch}/out")
    assert {(r.subject, r.decision, r.arms_looked_up) for r in decisions.collect()} == {
        ("T1", "placebo", 3), ("T1", "Drug B", 3), ("T6", None, None)}
    found = sorted((r.reason, r.line[:2]) for r in aside.collect())
    assert [reason for reason, _ in found] == ["arms_looked_up is no whole number"] * 3 + ["no nct_id"] * 2 + [
        "wrong number of fields"] * 2
    assert all(r.file.endswith("c.csv") for r in aside.collect())


@pytest.mark.parametrize("header, text", [
    (("nct_id", "a"), "lacks arms_looked_up"), (("nct_id", "a", "arms_looked_up", "remark"), "unknown column remark"),
    (("nct_id", "a", "a", "arms_looked_up"), "a more than once"), ((), "lacks nct_id")])
def test_files_with_unexpected_columns_are_refused(spark, scratch, header, text):
    path = _file(scratch, "c.csv", [header] if header else [])
    with pytest.raises(UnexpectedColumns, match=text):
        import_reviewed_files(spark, {"comparator": path}, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_an_edited_queue_settles_comparators(spark, scratch):
    columns = "nct_id string, atc_7 string, a string, b string, enrollment int, conditions string, nct_id_link string, " \
              "official_title string, comparator string"
    rows = [(f"T{i}", "A10BA02", None, "metformin", 100, "Diabetes Mellitus, Type 2", "link", f'Title, "{i}"', "undefined")
            for i in range(3)]
    selected = spark.createDataFrame(rows, columns)
    queue = write_csv(cohort.review_queue(selected), f"{scratch}/queue", single_file=True)
    [part] = [f for f in os.listdir(queue) if f.endswith(".csv")]
    with open(f"{queue}/{part}", encoding="utf-8", newline="") as f:
        lines = list(csv.DictReader(f))
    edited = {"T0": "placebo", "T1": "timing study", "T2": "insulin"}
    lines = [{**line, "a": edited[line["nct_id"]], "arms_looked_up": "4"} for line in lines]
    path = _file(scratch, "edited.csv", [tuple(lines[0]), *(tuple(line.values()) for line in lines)])
    decisions, _ = import_reviewed_files(spark, {"comparator": path}, f"{scratch}/out")
    resolved = cohort.resolve_comparators(selected, cohort.comparator_decisions(decisions))
    assert [(r.nct_id, r.comparator) for r in resolved.collect()] == [("T0", "plac_stnd")]
