import os
import tempfile
from flowsentry.sources.delimited import read_lines


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_lines_of_equal_names_in_two_folders(spark):
    paths = []
    for part in range(2):
        folder = tempfile.mkdtemp(prefix="run-upload-")
        paths.append(_write(folder, "flows.csv", "id,rate\n" + "".join(f"{part}-{i},{i}\n" for i in range(50))))
    lines = read_lines(spark, paths).collect()
    assert len({r.file_name for r in lines}) == 2
    for name in {r.file_name for r in lines}:
        rows = sorted((r.line_no, r.line) for r in lines if r.file_name == name)
        assert [n for n, _ in rows] == list(range(1, 52)) and rows[0][1] == "id,rate" and rows[50][1].endswith(",49")
