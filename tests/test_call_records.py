"""Call records against SQL, and as other systems read them."""

import json
import os

import pytest

from campusflow.plans import call_patterns
from tests.conftest import as_bag, duck


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_records(spark, sf_dir, tmp_path, name):
    folder = sf_dir.replace("sf0.01", name)
    expected = duck(folder).execute(call_patterns.CALL_RECORDS_SQL).fetchall()
    for _ in range(2):  # a rerun replaces the first output
        rows = call_patterns.call_records(spark, folder, f"{tmp_path}/records").collect()
    plain = lambda units: repr([(u["UnitID"], u["UnitType"], None if u["Delay"] is None else round(u["Delay"], 4)) for u in units])
    assert as_bag([(*r[:-1], plain(r.units)) for r in rows]) == as_bag([(*r[:-1], plain(json.loads(r[-1]))) for r in expected])
    lines = [json.loads(line) for part in os.listdir(tmp_path / "records") if part.endswith(".json") for line in open(tmp_path / "records" / part)]
    assert len(lines) == len(expected) and all(r["units"] for r in lines)
