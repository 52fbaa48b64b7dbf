import os
import tempfile

from payerlens.plans import search
from payerlens.sources.text import list_files, read_text_lines


def test_text_files_become_numbered_lines(spark):
    folder = tempfile.mkdtemp(prefix="payerlens-docs-")
    with open(os.path.join(folder, "benefits.txt"), "w", encoding="utf-8") as fh:
        fh.write("Benefits\n========\n\nCOPAYS\n------\nSpecialist visit: $40 ≥ 1 visit\r\n")
    with open(os.path.join(folder, "empty_end.txt"), "w", encoding="utf-8") as fh:
        fh.write("one\n\t \n two")
    lines = read_text_lines(spark, folder)
    got = sorted(tuple(r) for r in lines.collect())
    assert got == [
        ("benefits.txt", 1, "Benefits"),
        ("benefits.txt", 2, "========"),
        ("benefits.txt", 4, "COPAYS"),
        ("benefits.txt", 5, "------"),
        ("benefits.txt", 6, "Specialist visit: $40 ≥ 1 visit\r"),
        ("empty_end.txt", 1, "one"),
        ("empty_end.txt", 3, " two"),
    ]
    passages = {r["passage_id"]: r for r in search.chunk_policy_documents(lines).collect()}
    assert passages["benefits.txt#2"]["heading"] == "COPAYS"
    files = {os.path.basename(r["path"]): r["length"] for r in list_files(spark, folder, "*.txt").collect()}
    assert files["empty_end.txt"] == 11
