"""Jobs without a SQL statement, checked against plain-Python versions over whole tables."""

import json
import re
from html.parser import HTMLParser

import pytest
from clickgem.operators import normalize
from clickgem.plans import load
from clickgem.sources.raw_events import restore_raw_events
from tests import model


def test_stringify_values_matches_model(spark, odd):
    raw = restore_raw_events(spark.read.parquet(f"{odd}/event_docs.parquet")).events
    got = {(r.event_id, r.field): r.value for r in normalize.stringify_values(raw).collect()}
    want = {}
    for r in raw.select("event_id", "doc").collect():
        for k, v in json.loads(r.doc).items():
            if k not in ("_id", "option", "cart_products"):
                want[(r.event_id, k)] = model.text(v)
    assert set(got) == set(want)
    bad = [(k, v, got[k]) for k, v in want.items()
           if v != got[k] and not (v[:1] in "{[" and json.loads(v) == json.loads(got[k]))]
    assert bad == []


class _Page(HTMLParser):
    """First-h1 text and script texts of a page, as a reference for the JVM extraction."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.scripts, self.in_script, self.h1, self.h1_depth, self.h1_done = [], False, None, 0, False

    def handle_starttag(self, tag, attrs):
        if tag == "script":
            self.in_script = True
            self.scripts.append("")
        if tag == "h1" and not self.h1_done:
            self.h1_depth += 1
            if self.h1 is None:
                self.h1 = ""

    def handle_endtag(self, tag):
        if tag == "script":
            self.in_script = False
        if tag == "h1" and self.h1_depth:
            self.h1_depth -= 1
            self.h1_done = self.h1_depth == 0

    def handle_data(self, data):
        if self.in_script:
            self.scripts[-1] += data
        elif self.h1_depth and not self.h1_done:
            self.h1 += data


NAME = "var react_data"


def _assigned(script):
    """The text assigned to the product variable: from its first brace to the first ``};``."""
    for rest in script.split(NAME)[1:]:
        sign, _, value = rest.partition("=")
        value = value.lstrip()
        if not sign.strip() and value.startswith("{") and "};" in value:
            return value[:value.index("};") + 1]
    return None


def _expected(page, requested):
    """Heading and product record (None if there is none) of a page."""
    parser = _Page()
    parser.feed(page or "")
    record = next(filter(None, map(_assigned, parser.scripts)), "null")
    try:
        record = json.loads(record)
    except ValueError:
        record = None
    if isinstance(record, dict):
        record = (record.get("name", ""), str(record.get("product_id", requested)), record.get("sku", ""))
    else:
        record = None
    return parser.h1 and parser.h1.strip(), record


def _infer(values):
    present = [v for v in values if v is not None]
    if present and all(re.fullmatch(r"-?[0-9]+", v) and -2**63 <= int(v) < 2**63 for v in present):
        return "bigint"
    if present and all(re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", v) for v in present):
        return "double"
    return "string"


@pytest.mark.parametrize("job,table", [
                                       (load.read_landed_locations, "ip_locations")])
def test_inferred_readers_match_model(spark, sf001, job, table):
    lines = [r.line for r in load.load_landing_files(spark, sf001).filter(f"table_name = '{table}'").collect()]
    objs = [json.loads(x) for x in lines]
    keys = {k for o in objs for k in o}
    text = lambda v: None if v is None else (v if isinstance(v, str) else json.dumps(v))
    types = {k: _infer([text(o.get(k)) for o in objs]) for k in keys}
    df = job(spark, sf001)
    assert dict(df.dtypes) == types
    got = sorted(json.dumps(r.asDict(), sort_keys=True, default=str) for r in df.collect())
    cast = {"bigint": int, "double": float, "string": lambda v: v}
    want = sorted(json.dumps({k: None if text(o.get(k)) is None else cast[types[k]](text(o.get(k))) for k in keys},
                             sort_keys=True, default=str) for o in objs)
    assert got == want


def test_approx_distinct_within_bound(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    exact = load.distinct_profile(spark, root).first().asDict()
    approx = load.approx_distinct_profile(spark, root).first().asDict()
    for k, v in exact.items():
        if v < 1000:
            assert approx[k] == v
        else:
            assert abs(approx[k] - v) <= 0.05 * v

