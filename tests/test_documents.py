"""Schema documents, warehouse scans and learned roles, checked against
catalogs rebuilt in Python from the raw rows."""

import collections
import json
import os

import duckdb
import pytest
from pyspark.ml import PipelineModel

from tablecairn.functions.json_reply import analysis_reply
from tablecairn.operators.analysis import CATEGORIES, COLORS
from tablecairn.functions.text import blocked_word
from tablecairn.plans import analysis, profiling, results
from tablecairn.session import run_folder
from tablecairn.sources.tables import SHARED_TABLES


def _dialect(url):
    if url is None or not url.strip():
        return None
    scheme = url.strip().split(":", 1)[0].lower().split("+")[0]
    return {"postgres": "postgresql", "mariadb": "mysql"}.get(scheme, scheme)


def _documents(base, only_table=None):
    """Schema documents built by hand from the distinct raw catalog rows."""
    con = duckdb.connect()
    q = lambda sql: con.execute(sql.replace("$", base)).fetchall()
    columns = collections.defaultdict(dict)
    for s, t, o, c, d, n, dv in q("select distinct source_id, table_name, ordinal, column_name, data_type, "
                                  "nullable, default_value from '$/raw_catalog_columns.parquet'"):
        columns[s].setdefault(t, {})[o] = {"name": c, "type": d, "nullable": True if n is None else n,
                                           "default": None if dv == "" else dv}
    pks, fks = collections.defaultdict(dict), collections.defaultdict(list)
    for s, t, kind, fc, tt, tc in q("select distinct source_id, table_name, kind, from_columns, to_table, to_columns "
                                    "from '$/raw_catalog_constraints.parquet'"):
        kind = kind.strip().upper()
        if kind == "PRIMARY KEY":
            pks[(s, t)] = list(fc)
        elif kind == "FOREIGN KEY":
            for i, c in enumerate(fc):
                to = tc[i] if tc is not None and i < len(tc) and tc[i] is not None else "id"
                fks[(s, t)].append({"from_table": t, "from_column": c, "to_table": tt, "to_column": to,
                                    "type": "foreign_key"})
    indexes = collections.defaultdict(lambda: collections.defaultdict(list))
    unique = {}
    for s, t, name, pos, c, u in q("select distinct * from '$/raw_catalog_indexes.parquet'"):
        indexes[(s, t)][name].append((pos, c))
        unique[(s, t, name)] = unique.get((s, t, name), False) or bool(u)
    urls = dict(q("select source_id, url from '$/catalog_sources.parquet'"))
    docs = {}
    for s, tables in columns.items():
        names = sorted(t for t in tables if only_table is None or t == only_table)
        if not names:
            continue
        entries = [{"name": t, "columns": [tables[t][o] for o in sorted(tables[t])],
                    "primary_keys": pks.get((s, t), []), "foreign_keys": fks.get((s, t), []),
                    "indexes": [{"name": n, "columns": [c for _, c in sorted(cols)], "unique": unique[(s, t, n)]}
                                for n, cols in indexes[(s, t)].items()]}
                   for t in names]
        docs[s] = {"dialect": _dialect(urls.get(s)), "tables": entries,
                   "relationships": [e for t in names for e in fks.get((s, t), [])]}
    return docs


def _canonical(doc):
    """Lists whose order the document does not fix, sorted."""
    key = lambda x: json.dumps(x, sort_keys=True)
    for t in doc["tables"]:
        t["foreign_keys"] = sorted(t["foreign_keys"], key=key)
        t["indexes"] = sorted(t["indexes"], key=key)
    doc["relationships"] = sorted(doc["relationships"], key=key)
    return doc


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_scan_checks_catalog_against_file_schemas(spark, folder, request):
    base = request.getfixturevalue(folder)
    con = duckdb.connect()
    listed = con.execute(f"select distinct table_name, column_name, data_type "
                         f"from '{base}/raw_catalog_columns.parquet' where source_id = 1").fetchall()
    schemas = {}
    for table in {t for t, _, _ in listed}:
        path = os.path.join(base, f"{table}.parquet")
        schemas[table] = ({f.name: f.dataType.simpleString() for f in spark.read.parquet(path).schema.fields}
                          if os.path.exists(path) else {})
    got = {(r.table_name, r.column_name): (r.data_type, r.found, r.type_match)
           for r in profiling.scan_source(spark, base).collect()}
    expected = {}
    for t, c, d in listed:
        found = c in schemas[t]
        expected[(t, c)] = (d, found, found and d is not None and schemas[t][c].lower() == d.lower())
    assert got == expected


def test_learned_roles_label_every_table_and_meet_the_quality_bar(spark, sf001):
    out = run_folder(spark, "roles_test")
    roles = {(r.source_id, r.table_name): r.category
             for r in analysis.learn_table_roles(spark, sf001, out_dir=out).collect()}
    con = duckdb.connect()
    tables = set(con.execute(f"select distinct source_id, table_name from '{sf001}/raw_catalog_columns.parquet'")
                 .fetchall())
    assert roles.keys() == tables
    assert set(roles.values()) <= set(CATEGORIES)
    PipelineModel.load(f"{out}/model")
    scores = {r.label: (r.n_labels, r.agreement) for r in spark.read.parquet(f"{out}/agreement").collect()}
    assert scores["all"][1] >= 0.6
    assert all(share >= 0.4 for label, (n, share) in scores.items() if label != "all" and n >= 100)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_analysis_consistency_counts(spark, folder, request):
    base = request.getfixturevalue(folder)
    con = duckdb.connect()
    latest = {}
    for s, at, reply in con.execute(f"select source_id, requested_at, reply from '{base}/analysis_replies.parquet'"
                                    ).fetchall():
        # the latest request wins; among equal times the larger text, with no text lowest
        key = (at, reply is not None, reply or "")
        if s not in latest or key > latest[s][0]:
            latest[s] = (key, reply)
    tables = collections.defaultdict(set)
    for s, t in con.execute(f"select distinct source_id, table_name from '{base}/raw_catalog_columns.parquet'"
                            ).fetchall():
        tables[s].add(t)
    chosen = spark.createDataFrame([(s, r) for s, (_, r) in latest.items()], "source_id bigint, reply string")
    parsed = {r.source_id: r.a for r in chosen.select("source_id", analysis_reply("reply").alias("a")).collect()}
    got = {r.source_id: r for r in analysis.analysis_consistency(spark, base).collect()}
    assert got.keys() == latest.keys()
    for s, a in parsed.items():
        known = tables[s]
        classes, links = a.classifications or [], a.inferred or []
        expected = (a.parse_error, len(classes),
                    sum(c.table not in known for c in classes) + sum(l["from"] not in known or l.to not in known
                                                                     for l in links),
                    len(known - {c.table for c in classes}),
                    sum(c.category not in CATEGORIES for c in classes), sum(c.color not in COLORS for c in classes),
                    len(links))
        r = got[s]
        assert (r.parse_error, r.n_classified, r.n_unknown_tables, r.n_unclassified, r.n_bad_category,
                r.n_bad_color, r.n_links) == expected, s


def test_run_query_outcomes_match_an_independent_rerun(spark, tiny):
    rows = results.run_query(spark, tiny).collect()
    assert len({r.statement for r in rows}) == len(rows) and rows
    plain = spark.newSession()
    for table in SHARED_TABLES:
        path = os.path.join(tiny, f"{table}.parquet")
        if os.path.exists(path):
            plain.read.parquet(path).createOrReplaceTempView(table)
    screened = {r.s: r.w for r in spark.createDataFrame([(r.statement,) for r in rows], "s string")
                .select("s", blocked_word("s").alias("w")).collect()}
    for r in rows:
        assert r.status in ("ok", "refused", "failed")
        assert (r.row_count is not None) == (r.status == "ok")
        if screened[r.statement] is not None:
            assert r.status == "refused"
        if r.status == "refused":
            continue
        try:
            count = plain.sql(r.statement.strip().rstrip(";")).count()
        except Exception:
            count = None
        assert (r.status, r.row_count) == (("ok", count) if count is not None else ("failed", None)), r.statement


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_annotated_documents_merge_the_latest_analysis(spark, folder, request):
    base = request.getfixturevalue(folder)
    con = duckdb.connect()
    latest = {}
    for s, at, reply in con.execute(f"select source_id, requested_at, reply from '{base}/analysis_replies.parquet'"
                                    ).fetchall():
        # the latest request wins; among equal times the longer text, then the larger
        key = (at, reply is not None, len(reply or ""), reply or "")
        if s not in latest or key > latest[s][0]:
            latest[s] = (key, reply)
    plain = _documents(base)
    chosen = spark.createDataFrame([(s, latest[s][1] if s in latest else None) for s in plain],
                                   "source_id bigint, reply string")
    parsed = {r.source_id: r.a for r in chosen.select("source_id", analysis_reply("reply").alias("a")).collect()}
    got = {r.source_id: r for r in analysis.schema_graph_annotated(spark, base).collect()}
    assert got.keys() == plain.keys()
    for s, doc in plain.items():
        known = {t["name"] for t in doc["tables"]}
        a = parsed[s]
        inferred = [{"from": l["from"], "to": l.to, "type": l.type, "confidence": l.confidence, "reason": l.reason}
                    for l in (a.inferred or []) if l["from"] in known and l.to in known]
        classes = [{"table": c.table, "category": c.category, "color": c.color, "reason": c.reason}
                   for c in (a.classifications or []) if c.table in known]
        row, document = got[s], json.loads(got[s].document)
        assert (row.n_tables, row.n_inferred, row.n_classified, row.parse_error) == (
            len(doc["tables"]), len(inferred), len(classes), a.parse_error), s
        assert document["inferred_relationships"] == inferred and document["table_classifications"] == classes, s
        plain_part = {k: v for k, v in document.items() if k in ("dialect", "tables", "relationships")}
        assert _canonical(plain_part) == _canonical(doc), s
