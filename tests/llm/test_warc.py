"""Web archives: round trip, and recovery from damage made for the tests."""

import io
import zlib

import pytest

from flowsentry.llm import warc


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(3, "u", "same"), (1, None, "same"), (2, "a\r\nb", ""), (4, "u", None), (None, "u", "same"),
                                   (9, "u", "WARC/1.1\r\n\x1f")], "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(pages, str(tmp_path / "a"), files=2)).collect()
    got = {r.record_id: r for r in rows}
    assert len(rows) == 6 and not any(r.problem for r in rows)
    assert got["urn:page:1"].record_type == "response" and bytes(got["urn:page:1"].payload) == b"same"
    for revisit, first in (("3", "1"), ("null", "1"), ("4", "2")):
        assert got[f"urn:page:{revisit}"].refers_to == f"urn:page:{first}"
        assert got[f"urn:page:{revisit}"].payload_digest == got[f"urn:page:{first}"].payload_digest
    assert got["urn:page:3"].payload_bytes == 4
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path / "b"))).count() == 0


@pytest.mark.parametrize("zipped", [True, False])
def test_damage_is_quarantined(zipped):
    records = [warc.build_record(f"urn:page:{i}", "u", "2026-01-01T00:00:00Z", bytes([i]) * 900) for i in range(9)]
    parts = [zlib.compress(r, wbits=31) if zipped else r for r in records]
    parts[3] = parts[3][:60] + b"!!" + parts[3][62:-5]
    parts[8] = parts[8][:-9]
    data = b"junk" + b"".join(parts)
    rows = list(warc.read_records(io.BytesIO(data)))
    assert [r["record_id"] for r in rows if "problem" not in r] == [f"urn:page:{i}" for i in (0, 1, 2, 4, 5, 6, 7)]
    assert len([r for r in rows if "problem" in r]) == 3
    assert [r["offset"] for r in rows[1:]] + [len(data)] == [r["offset"] + r["length"] for r in rows]
