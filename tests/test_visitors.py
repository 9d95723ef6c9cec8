"""Device jobs against plain Python over small random histories made up for the tests."""

import datetime as dt
import json
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clickgem.operators import staging, visitors
from clickgem.operators.components import connected_components
from clickgem.plans import visitors as jobs
from clickgem.plans import warehouse
from clickgem.sources.landed import read_landed_events
from clickgem.sources.tables import materialize

START = 1586044800
FIELDS = ("_id", "device_id", "time_stamp", "collection", "product_id", "user_id_db", "email_address", "utm_source", "utm_medium", "order_id")
RATES = [("EUR", 2.0), ("EUR", 1.5), ("CHF", None)]


def history(seed):
    pick = random.Random(seed)
    rows = []
    for i in range(400):
        row = {
            "_id": pick.choice([f"e{i}", f"e{i // 2}", None]),
            "device_id": pick.choice([*"abcdefgh", "", None]),
            "time_stamp": pick.choice([str(START + 60 * pick.randrange(3000)), str(START + 1800 * pick.randrange(90)), "soon", None]),
            "collection": pick.choice([*visitors.CART_EVENTS, visitors.PURCHASE, visitors.PRODUCT_VIEW, visitors.PRODUCT_VIEW, "other", None]),
            "product_id": pick.choice(["1", "2", "10", "30", "x9", "", None]),
            "user_id_db": pick.choice(["0", "", None, "0", f"c{pick.randrange(40)}"]),
            "email_address": pick.choice(["", None, " ", f" M{pick.randrange(60)}@x ", f"m{pick.randrange(60)}@X"]),
            "utm_source": pick.choice(["", None, "False", "mail", "ads"]), "utm_medium": pick.choice([None, "m", "n"]), "order_id": str(i),
            "cart_products": [{"product_id": pick.choice("12"), "amount": "1", "price": pick.choice(["10.00", "3.50", "", "free"]),
                               "currency": pick.choice(["EUR", "CHF", "USD"]), "option": []} for _ in range(pick.randrange(4))],
        }
        rows += [row] * pick.choice([1, 1, 2])
    # One stamp in microseconds and one beyond what fits a date.
    return rows + [rows[0] | {"device_id": "z", "time_stamp": "1586000000000000"}, rows[0] | {"device_id": "z", "time_stamp": str(-(1 << 63))}]


@pytest.fixture(scope="module", params=[1, 2])
def rows(request):
    return history(request.param)


def stage(spark, rows):
    lines = [("f", i, json.dumps(r)) for i, r in enumerate(rows)]
    return staging.stg_events(read_landed_events(spark.createDataFrame(lines, "file_name string, line_no long, line string")))


@pytest.fixture(scope="module")
def staged(spark, rows):
    return stage(spark, rows).cache()


@pytest.fixture
def store(tmp_path):
    return lambda df, name: materialize(df, f"{tmp_path}/{name}")


def second(row):
    text = row["time_stamp"]
    return int(text) if text and text.lstrip("-").isdigit() else None


def time(seconds):
    inside = seconds is not None and -62135596800 <= seconds <= 253402300799
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds) if inside else None


def result(df):
    """Sorted rows, with sums of prices rounded."""
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect()), key=repr)


def worth(row):
    """The prices in dollars of the different lines in a cart."""
    rate = {"EUR": 2.0}
    lines = {tuple(line[k] for k in ("product_id", "amount", "price", "currency")) for line in row["cart_products"]}
    return {line: float(line[2]) * rate.get(line[3], 1) if line[2][:1].isdigit() else None for line in lines}


def total(values):
    known = [v for v in values if v is not None]
    return round(sum(known), 6) if known else None


def test_visits(spark, rows, staged):
    devices = defaultdict(list)
    for r in rows:
        if r["device_id"] and second(r) is not None:
            devices[r["device_id"]].append(r)
    want = []
    for device, own in devices.items():
        own.sort(key=second)
        visits = []
        for r in own:
            if not visits or second(r) - second(visits[-1][-1]) > 1800:
                visits.append([])
            visits[-1].append(r)
        want += [(device, time(second(v[0])), time(second(v[-1])), len({r["_id"] for r in v} - {None}),
                  len({r["product_id"] for r in v if r["collection"] == visitors.PRODUCT_VIEW} - {None, ""}),
                  any(r["collection"] == visitors.PURCHASE for r in v)) for v in visits]
    assert result(visitors.device_visits(staged)) == sorted(want, key=repr)


def test_a_pause_of_exactly_the_gap_stays_within_the_visit(spark):
    at = [0, 1800, 3601, 3601 + 1799, 9000]
    events = stage(spark, [{"_id": str(t), "device_id": "a", "time_stamp": str(START + 7 + t)} for t in at])
    found = visitors.device_visits(events).orderBy("visit_start").select("events").collect()
    assert [r.events for r in found] == [2, 2, 1]


def test_purchases(spark, rows, staged):
    events = list({json.dumps(r): r for r in rows}.values())
    want = []
    for p in events:
        if p["collection"] != visitors.PURCHASE:
            continue
        touches = [(second(t), t["utm_source"], t["utm_medium"] or "", t["utm_medium"]) for t in events
                   if p["device_id"] and t["device_id"] == p["device_id"] and t["utm_source"] not in (None, "", "False")
                   and None not in (second(t), second(p)) and second(t) <= second(p)]
        at, source, _, medium = max(touches, default=(None,) * 4, key=lambda t: t[:3])
        want.append((p["_id"], p["order_id"], source, medium, time(at), total(worth(p).values())))
    rates = spark.createDataFrame(RATES, "currency string, rate_to_usd double")
    assert result(visitors.attribute_purchases(staged, rates)) == sorted(want, key=repr)


def test_carts(spark, rows, staged):
    want = []
    for device in {r["device_id"] for r in rows} - {None, ""}:
        own = [r for r in rows if r["device_id"] == device and second(r) is not None]
        carts = [r for r in own if r["collection"] in visitors.CART_EVENTS]
        last = max(map(second, carts), default=None)
        lines = {k: v for r in carts if second(r) == last for k, v in worth(r).items()}
        if lines and not any(r["collection"] == visitors.PURCHASE and second(r) >= last for r in own):
            emails = [r["email_address"] for r in carts if second(r) == last and r["email_address"]]
            want.append((device, max(emails, default=None), time(last), len(lines), total(lines.values())))
    rates = spark.createDataFrame(RATES, "currency string, rate_to_usd double")
    assert result(visitors.abandoned_carts(staged, rates)) == sorted(want, key=repr)


def plain_components(links):
    name = {}
    for a, b in links:
        one, other = name.setdefault(a, a), name.setdefault(b, b)
        name = {n: min(one, other) if x in (one, other) else x for n, x in name.items()}
    return name


def test_visitors(spark, store):
    """More devices than in the histories, so that not all are one visitor."""
    pick = random.Random(4)
    rows = [{"device_id": f"d{pick.randrange(150)}", "user_id_db": pick.choice(["0", "", None, f"c{pick.randrange(90)}"]),
             "email_address": pick.choice(["", " ", None, f" M{pick.randrange(90)}@x", f"m{pick.randrange(90)}@X "])} for _ in range(200)]
    rows += [{"device_id": "", "user_id_db": "c1"}, {"user_id_db": "c2"}]
    links = [(r["device_id"], r["device_id"]) for r in rows if r.get("device_id")]
    for a, b in combinations([r for r in rows if r.get("device_id")], 2):
        ids = [(r["user_id_db"] if r["user_id_db"] != "0" else None) or None for r in (a, b)]
        emails = [(r["email_address"] or "").strip().lower() or None for r in (a, b)]
        if ids[0] and ids[0] == ids[1] or emails[0] and emails[0] == emails[1]:
            links.append((a["device_id"], b["device_id"]))
    name = plain_components(links)
    size = defaultdict(int)
    for visitor in name.values():
        size[visitor] += 1
    assert 3 < len(size) < len(name) - 20
    assert result(visitors.resolve_visitors(stage(spark, rows), store)) == sorted((d, v, size[v]) for d, v in name.items())


def test_components_of_a_long_chain_take_few_passes(spark, store):
    names = []

    def counted(df, name):
        names.append(name)
        return store(df, name)

    chain = spark.range(1000).select(F.col("id"), F.col("id") + 1)
    found = connected_components(chain.union(spark.createDataFrame([(5000, 4000), (5000, 6000), (7, 7)])), counted)
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1001)} | {(4000, 4000), (5000, 4000), (6000, 4000)}
    assert sum(n.startswith("names") for n in names) <= 15


def test_no_links(spark, store):
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long"), store).collect() == []


@pytest.mark.parametrize("block", [visitors.BLOCK, 2])
def test_product_pairs(spark, rows, staged, store, block):
    seen = defaultdict(set)
    for r in rows:
        if r["collection"] == visitors.PRODUCT_VIEW and r["device_id"] and (r["product_id"] or "").isdigit():
            seen[r["product_id"]].add(r["device_id"])
    want = [(a, b, len(seen[a] & seen[b]), round(len(seen[a] & seen[b]) / len(seen[a] | seen[b]), 6))
            for a, b in combinations(sorted(seen), 2) if seen[a] & seen[b]]
    assert want and result(visitors.products_viewed_together(staged, store, block)) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revenue_is_that_of_the_fact(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    fact, credited = (df.agg(F.sum(c)).first()[0] for df, c in (
        (warehouse.fact_sales_unique(spark, root), "price_usd"), (jobs.attribute_purchases(spark, root), "revenue_usd")))
    assert credited == pytest.approx(fact)


@pytest.mark.parametrize("job", [jobs.device_visits, jobs.abandoned_carts, jobs.resolve_visitors, jobs.products_viewed_together])
def test_jobs_over_tables(spark, data_dir, job):
    found = job(spark, f"{data_dir}/odd")
    assert found.count() == found.dropDuplicates(found.columns[:2]).count() > 0
