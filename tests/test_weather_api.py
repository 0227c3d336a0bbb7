import datetime as dt
from urllib.parse import parse_qs, urlparse

from airshed.operators.weather import is_json, weather_with_fallback
from airshed.sources.weather_api import fetch_missing_weather, fetch_weather

GOOD = """{"daily": {"time": ["2025-07-01", "2025-07-02"], "temperature_2m_mean": [18.5, null],
  "relative_humidity_2m_mean": [60, 62], "windspeed_10m_mean": [4.1, 3.9%s]}}"""

#: Made-up answers of the weather service, by latitude.
ANSWERS = {1.0: (200, GOOD % ""), 2.0: (200, GOOD % ", 7.7"), 3.0: (200, "{}"), 4.0: (500, "busy"), 5.0: (200, "{bad"),
           6.0: (200, '{"daily": null}')}


def transport():
    """A local function, so that it travels to the workers whole."""

    def answer(url):
        asked = parse_qs(urlparse(url).query)
        assert asked["start_date"] == ["2025-07-01"] and asked["end_date"] == ["2025-07-02"]
        latitude = float(asked["latitude"][0])
        if latitude not in ANSWERS:
            raise TimeoutError("no answer")
        return ANSWERS[latitude]

    return answer


def test_every_request_is_logged_and_failures_fall_back(spark, tmp_path):
    ranges = spark.createDataFrame([(f"C{i}", float(i), 0.0, "2025-07-01", "2025-07-02") for i in range(1, 8)],
                                   "city string, lat double, lon double, start_date string, end_date string")
    fetch_weather(ranges, transport()).write.parquet(str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))
    rows = {r.city: r for r in log.collect()}
    assert len(rows) == log.count() == 7
    assert (rows["C4"].status, rows["C4"].error, rows["C4"].body) == (500, None, "busy")
    assert (rows["C7"].status, rows["C7"].error, rows["C7"].body) == (None, "no answer", None)
    assert all(isinstance(r.requested_at, dt.datetime) for r in rows.values())
    days = weather_with_fallback(log.selectExpr("monotonically_increasing_id() AS response_id", "*"))
    found = {}
    for r in days.collect():
        found.setdefault((r.city, r.weather_source), []).append((str(r.date), r.t2m_mean))
    fetched = [("2025-07-01", 18.5), ("2025-07-02", None)]
    assert {k: sorted(v) for k, v in found.items() if k[1] == "fetched"} == {("C1", "fetched"): fetched, ("C2", "fetched"): fetched}
    assert {k[0]: len(v) for k, v in found.items() if k[1] == "synthetic"} == {"C4": 2, "C5": 2, "C6": 2, "C7": 2}


def test_a_rerun_asks_only_for_what_failed_after_growing_pauses(spark, tmp_path):
    ranges = spark.createDataFrame([(c, lat, 2.0, "2024-01-01", "2024-01-31") for c, lat in (
        ("sound", 1.0), ("broken", 9.0), ("broken", 9.0))], "city string, lat double, lon double, start_date string, end_date string")
    start = dt.datetime.now(dt.timezone.utc)

    def answer(url):
        if "latitude=9.0" in url:
            raise OSError("no way")
        return 200, "{}"

    def run(minutes):
        """Attempts so far per city, after a run this many minutes later."""
        log = fetch_missing_weather(ranges, str(tmp_path), answer, start + dt.timedelta(minutes=minutes))
        return {r.city: r["count"] for r in log.groupBy("city").count().collect()}

    assert run(0) == {"sound": 1, "broken": 1}
    assert run(0.5) == {"sound": 1, "broken": 1}  # the pause is not over
    assert run(3) == {"sound": 1, "broken": 2}
    assert run(1.7) == {"sound": 1, "broken": 2}  # the second pause is twice as long
    assert run(5) == {"sound": 1, "broken": 3}


def test_only_a_whole_json_value_is_json(spark):
    sound = ['{"a": 1}', ' {"a": [1, {"b": null}]} ', "[]", "1", '"x"', "null"]
    broken = ['{"a": 1} x', '{"a": 1}]', '{"a": 1}, {}', '{"a": NaN}', "{'a': 1}", '{"a": 1', "", " ", "1],[2", '1,"z":2', None]
    rows = spark.createDataFrame([(t,) for t in sound + broken], "body string")
    assert [r[0] for r in rows.select(is_json("body")).collect()] == [True] * len(sound) + [False] * len(broken)
