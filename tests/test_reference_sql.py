"""The backbone queries against independent reference SQL run by DuckDB on the test tables."""

from __future__ import annotations

import os

import pytest

from chorus.operators.reference_sql import oracle_statements
from chorus.plans import queries as q
from chorus.sources.tables import SCHEMAS
from compare import diff, duck_views

# Reference SQL averages confidences in binary floating point; on an exact 4th-place
# tie of the mean it may round the other way than the exact decimal mean.
TIE_TOLERANT = {"spot_species_rollup": "average_confidence"}
# Query names whose library function has a different name.
FUNCTION = {"recordings": "recordings_table"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_statements()))
def test_matches_reference(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    con = duck_views(root, list(SCHEMAS))
    con.execute("SET TimeZone='UTC'")
    ref = con.execute(oracle_statements()[name]).df()
    got = getattr(q, FUNCTION.get(name, name))(spark, root)
    cols = list(ref.columns)
    if name in TIE_TOLERANT:
        loose = TIE_TOLERANT[name]
        a, b = diff(got, ref, [c for c in cols if c != loose])
        assert not a and not b, (a[:3], b[:3])
        merged = got.toPandas().merge(ref, on=["project", "spot_key", "scientific_name"])
        assert ((merged[loose + "_x"] - merged[loose + "_y"]).abs() <= 0.000101).all()
    else:
        only_spark, only_ref = diff(got, ref, cols)
        assert not only_spark and not only_ref, (only_spark[:3], only_ref[:3])
