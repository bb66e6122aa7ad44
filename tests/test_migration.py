"""Migration statements: applied to one version they give the next, with the fewest changes."""

import random
import re
from itertools import combinations

from sluice.operators import ddl
from sluice.operators.migration import migration_script
from sluice.schemas import CHANGE_EVENTS


def _event(lsn, table, columns):
    sql = f"CREATE TABLE {table} ({', '.join(f'`{name}` {kind}' for name, kind in columns)})"
    return lsn, ["schema", "table", "sql"], ["s", table, sql], "INSERT", None


def applied(columns, statement):
    """The columns after each clause in turn."""
    for clause in statement.split("\n", 1)[1].split(",\n"):
        verb, name, text = re.fullmatch(r"(DROP|ADD|MODIFY) COLUMN `([a-z]+)`(.*)", clause).groups()
        if verb != "ADD":
            columns = [c for c in columns if c[0] != name]
        if verb != "DROP":
            kind, after = re.fullmatch(r" ([a-z]+(?:\(\d+\))?) (?:FIRST|AFTER `([a-z]+)`)", text).groups()
            at = 0 if after is None else [c[0] for c in columns].index(after) + 1
            columns = [*columns[:at], (name, kind), *columns[at:]]
    return columns


def kept(old, new):
    """The first of the longest lists of new positions whose columns stand in the same order in the old version."""
    for size in range(min(len(old), len(new)), -1, -1):
        for places in combinations(range(len(new)), size):
            found = [old.index(new[p]) if new[p] in old else None for p in places]
            if None not in found and found == sorted(found):
                return places


def test_statements_lead_from_version_to_version(spark):
    rnd = random.Random(5)
    versions = {}
    for lsn in range(90):
        columns = [(name, rnd.choice(["int", "int", "varchar(9)"])) for name in rnd.sample("abcdefg", rnd.randrange(1, 7))]
        versions[lsn] = rnd.choice("tuv"), columns if rnd.random() < 0.8 or lsn < 9 else versions[lsn - 3][1]
    rows = [_event(lsn, *v) for lsn, v in versions.items()] + [_event(200, "t", [("a", "int"), ("a", "int")]), _event(201, "t", [("a", "text")])]
    found = migration_script(ddl.read_events(spark.createDataFrame(rows, CHANGE_EVENTS)), rows_per_block=20).collect()
    assert len(found) == len(versions) - 3
    for r in found:
        old, new = versions[r.from_lsn][1], versions[r.lsn][1]
        assert r.from_lsn == max(n for n in versions if n < r.lsn and versions[n][0] == r.table_name)
        stay = kept(old, new)
        dropped = {name for name, _ in old} - {name for name, _ in new}
        assert r.changes == len(new) - len(stay) + len(dropped)
        if r.changes:
            assert r.ddl.startswith(f"ALTER TABLE `s`.`{r.table_name}`\n") and applied(old, r.ddl) == new
            changed = re.findall(r"(?:ADD|MODIFY) COLUMN `([a-z]+)`", r.ddl)
            assert changed == [name for i, (name, _) in enumerate(new) if i not in stay]
        else:
            assert r.ddl is None and old == new
