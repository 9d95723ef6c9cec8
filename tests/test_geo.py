from clickgem.operators import geo


def _ranges(spark):
    # Two ranges with a gap between them, and one spanning several /16 blocks.
    rows = [(1, 167772160, 167772415, "AA", "Aland", "R1", "C1"),
            (2, 167772672, 167772927, "BB", "Bland", "R2", "-"),
            (3, 167837696, 168034303, "-", "-", "-", "-")]
    return spark.createDataFrame(rows, "range_id bigint, ip_from bigint, ip_to bigint, country_code string, "
                                       "country_name string, region string, city string")


def test_range_bounds_gaps_and_unreadable(spark):
    ips = spark.createDataFrame([(x,) for x in [
        "10.0.0.0", "10.0.0.255", "10.0.1.5", "10.0.2.0", "10.0.2.255", "10.1.0.0", "10.3.255.255",
        "10.4.0.0", "::1", " 10.0.0.1", "10.0.0.300"]], "ip string")
    got = {r.ip: r for r in geo.geolocate_ips(ips, _ranges(spark)).collect()}
    assert len(got) == 11
    assert got["10.0.0.0"].country_code == "AA" and got["10.0.0.255"].city == "C1"
    assert got["10.0.1.5"].country_code == "-" and got["10.0.1.5"].city == "-"
    assert got["10.0.2.0"].country_code == "BB" and got["10.0.2.255"].city == "-"
    assert got["10.1.0.0"].country_code == "-" and got["10.3.255.255"].country_name == "-"
    assert got["10.4.0.0"].country_code == "-"
    for bad in ["::1", " 10.0.0.1", "10.0.0.300"]:
        assert got[bad].country_code is None and got[bad].city is None


def test_range_join_is_an_equi_join(spark):
    ips = spark.createDataFrame([("10.0.0.1",)], "ip string")
    plan = geo.geolocate_ips(ips, _ranges(spark))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_geolocate_unique_rejects_and_counts(spark):
    ips = spark.createDataFrame([(x,) for x in ["10.0.0.1", "-", "", None, "::1", "10.0.1.1"]], "ip string")
    out = geo.geolocate_unique_ips(ips, _ranges(spark)).collect()
    assert sorted(r.ip for r in out) == ["10.0.0.1", "10.0.1.1"]
    c = geo.geolocation_counts(ips).first()
    assert (c.processed, c.rejected) == (2, 4)
    assert geo.valid_ips(ips).count() == 3


def test_upsert_replaces_all_rows_of_a_batch_ip(spark):
    cols = "ip string, country_code string, country_name string, region string, city string"
    stored = spark.createDataFrame([("a", "1", "x", "x", "x"), ("a", "2", "x", "x", "x"), ("b", "3", "x", "x", "x")], cols)
    batch = spark.createDataFrame([("a", "9", "y", "y", "y"), ("c", "8", "y", "y", "y")], cols)
    once = geo.upsert_ip_locations(stored, batch)
    twice = geo.upsert_ip_locations(once, batch)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted((r.ip, r.country_code) for r in once.collect()) == [("a", "9"), ("b", "3"), ("c", "8")]
