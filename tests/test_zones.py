"""Collections of documents on disk."""

from __future__ import annotations

from pathlib import Path

from parcela.sources.zones import zone_read, zone_write


def test_documents_are_stored_compressed(spark, tmp_path):
    rows = spark.range(50).selectExpr("id", "repeat('text ', 100) AS text")
    path = Path(zone_write(rows, str(tmp_path), "zone", "documents", fmt="json"))
    assert sum(file.stat().st_size for file in path.glob("part-*")) < 50 * 500 / 2
    back = zone_read(spark, str(tmp_path), "zone", "documents", fmt="json", schema=rows.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
