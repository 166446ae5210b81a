"""Named jobs over a data folder.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the landed-file
tables (``taxi_snapshots``, ``rain_snapshots``, ``flight_snapshots``), the
seat table (``aircraft_seats``) and the lookup tables (``route_plans``,
``places``) as Parquet, and returns the job's result as a DataFrame.

Jobs whose outputs others read write these themselves, below the new folder
``out`` (by default one under the session's checkpoint folder), and return
what they have written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.functions.columns import date_of_hour
from surgecast.operators import flights as fl
from surgecast.operators import rain as rn
from surgecast.operators import approx, forecast, hotspots, places, routes
from surgecast.operators import taxi as tx
from surgecast.plans import dashboard, date_index, hourly_state, incremental, pricing, publishing, reports
from surgecast.session import fresh_work_dir
from surgecast.sources import inference, landing, packing, polling, writers
from surgecast.sources.landed import read_landed, read_table
from surgecast.sources.seats import seat_table as typed_seats
from surgecast.sources.seats import seat_table_conflicts as seat_conflicts


def _taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "taxi")


def _rain(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "rain")


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "flight")


def _seat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "aircraft_seats")


def _seats(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_seats(_seat_rows(spark, data_dir))


def _written(result: DataFrame, out: str, csv_order: list[str] | None = None) -> DataFrame:
    """Store a result as ``out/table``, with ``csv_order`` also as one sorted CSV in ``out/csv``; returns the stored rows."""
    writers.write_result(result, f"{out}/table", f"{out}/csv" if csv_order is not None else None, csv_order)
    return result.sparkSession.read.schema(result.schema).parquet(f"{out}/table")


# ---------------------------------------------------------------------------
# Taxi feed


def taxi_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reported taxi point with its hour key."""
    return tx.taxi_positions(_taxi(spark, data_dir))


def airport_taxi_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi points strictly inside the airport box."""
    return tx.airport_sightings(tx.taxi_positions(_taxi(spark, data_dir)))


def hourly_taxi_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-box taxi sightings per hour."""
    return tx.hourly_taxi_supply(_taxi(spark, data_dir))


def taxi_count_extract(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Feed timestamp and reported taxi count per snapshot, written as one CSV."""
    return _written(tx.taxi_count_series(_taxi(spark, data_dir)), out or fresh_work_dir(spark, "taxi-counts"), [])


def taxi_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots whose reported count differs from their number of points."""
    return tx.taxi_count_mismatch(_taxi(spark, data_dir))


def stale_taxi_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed timestamps served for more than one poll."""
    return tx.stale_taxi_snapshots(_taxi(spark, data_dir))


def parked_taxi_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact in-box positions present in at least five consecutive minute polls."""
    return tx.parked_taxi_runs(_taxi(spark, data_dir), min_polls=5)


def taxi_cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide sightings per 0.01-degree cell and hour of day."""
    return tx.taxi_cell_density(_taxi(spark, data_dir))


# ---------------------------------------------------------------------------
# Flight feed and seats


def seat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed aircraft seat table."""
    return _seats(spark, data_dir)


def seat_table_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft codes with more than one seat row."""
    return seat_conflicts(_seat_rows(spark, data_dir))


def flight_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flight status with arrival time and hour."""
    return fl.flight_arrivals(_flights(spark, data_dir))


def flight_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with the seat count of their scheduled aircraft."""
    return fl.flight_passengers(_flights(spark, data_dir), _seats(spark, data_dir))


def hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats of arriving aircraft per arrival hour."""
    return fl.hourly_passengers(_flights(spark, data_dir), _seats(spark, data_dir))


def hourly_flight_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipe-separated codes of arriving flights per hour."""
    return fl.hourly_flight_codes(_flights(spark, data_dir))


def flight_extract(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Landed flights with departure, arrival, duration, terminal and aircraft, written as one CSV."""
    return _written(fl.flight_extract(_flights(spark, data_dir)), out or fresh_work_dir(spark, "flights"), [])


def flight_time_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each source supplies flight arrival and departure times."""
    return fl.flight_time_fallbacks(_flights(spark, data_dir))


def flights_without_arrival(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Flight statuses without any arrival time, written to a quarantine table."""
    return _written(fl.flights_without_arrival(_flights(spark, data_dir)), out or fresh_work_dir(spark, "flights-without-arrival"))


def top_departure_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten departure airports sending the most landed flights."""
    return fl.top_departure_airports(_flights(spark, data_dir), k=10)


def unknown_aircraft_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled aircraft codes without a seat row."""
    return fl.unknown_aircraft_codes(_flights(spark, data_dir), _seats(spark, data_dir))


# ---------------------------------------------------------------------------
# Rain feed


def rain_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station reading with its hour key."""
    return rn.rain_readings(_rain(spark, data_dir))


def selected_rain_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the selected stations flagged wet or dry."""
    return rn.selected_rain_flags(rn.rain_readings(_rain(spark, data_dir)))


def hourly_rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wet readings of the selected stations per hour."""
    return rn.hourly_rain_effect(_rain(spark, data_dir))


def hourly_wet_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected stations with any rain per hour."""
    return rn.hourly_wet_stations(_rain(spark, data_dir))


def rain_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots per hour each selected station reported in."""
    return rn.rain_station_coverage(_rain(spark, data_dir))


def rain_sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, negative and malformed-id readings per station and date."""
    return rn.rain_sensor_faults(rn.rain_readings(_rain(spark, data_dir)))


# ---------------------------------------------------------------------------
# Surcharge


def _surcharge(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.hourly_surcharge(_taxi(spark, data_dir), _flights(spark, data_dir),
                                    _rain(spark, data_dir), _seats(spark, data_dir))


def hourly_surcharge(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The hourly airport taxi surcharge, stored as a table and a CSV copy."""
    return _written(_surcharge(spark, data_dir), out or fresh_work_dir(spark, "surcharge"), ["date_hour"])


def hourly_surcharge_fractional(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surcharge on the wet-station scale in real arithmetic."""
    return pricing.hourly_surcharge_fractional(_taxi(spark, data_dir), _flights(spark, data_dir),
                                               _rain(spark, data_dir), _seats(spark, data_dir))


# ---------------------------------------------------------------------------
# Dashboard and reports


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_frames(_taxi(spark, data_dir), _flights(spark, data_dir),
                                      _rain(spark, data_dir), _seats(spark, data_dir))


def dashboard_frames(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The eight-column frame table the map dashboard replays, written as one CSV in this column order."""
    return _written(_frames(spark, data_dir).select(*dashboard.FRAME_COLUMNS), out or fresh_work_dir(spark, "frames"), ["frame_no"])


def dashboard_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values the dashboard shows per frame."""
    return dashboard.dashboard_display(_frames(spark, data_dir))


def dashboard_replay_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames 1 to 20, the dashboard's replay range."""
    return dashboard.replay_window(_frames(spark, data_dir), 1, 20)


def taxi_geojson_frames(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per frame, the GeoJSON point set of distinct in-box taxi positions, written as one file per frame."""
    out = out or fresh_work_dir(spark, "taxi-points")
    frames = _written(dashboard.taxi_geojson_frames(_frames(spark, data_dir), _taxi(spark, data_dir)), out)
    dashboard.write_geojson_frames(frames, f"{out}/frames")
    return frames


def surcharge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 hours of the surcharge result."""
    return reports.surcharge_preview(_surcharge(spark, data_dir), 20)


def surcharge_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hours with the highest surcharge."""
    return reports.surcharge_peak_hours(_surcharge(spark, data_dir), 10)


def daily_surcharge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date summary of the hourly surcharge."""
    return reports.daily_surcharge_summary(_surcharge(spark, data_dir))


def rolling_taxi_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly airport taxi supply with a trailing three-hour sum."""
    return reports.rolling_taxi_supply(hourly_taxi_supply(spark, data_dir), 3)


def hourly_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feed delivered per hour and whether the hour is priced."""
    return reports.hourly_feed_coverage(_taxi(spark, data_dir), _flights(spark, data_dir), _rain(spark, data_dir))


# ---------------------------------------------------------------------------
# Landed files and polling


def landed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file with name parts, JSON validity and size."""
    return landing.landed_file_inventory(landing.all_landed(spark, data_dir))


def validate_landed_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """A verdict for every landed file: ok or the first rejection reason; rejected files are written to a quarantine table."""
    out = out or fresh_work_dir(spark, "validation")
    verdicts = _written(landing.validate_landed_files(landing.all_landed(spark, data_dir)), out)
    writers.write_quarantine(verdicts.where("verdict <> 'ok'"), f"{out}/quarantine")
    return verdicts


def land_snapshots(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Land usable deliveries in a lake, one document per line, quarantine the rest, and return what was landed."""
    work = out or fresh_work_dir(spark, "landing")
    landing.land_snapshots(landing.all_landed(spark, data_dir), f"{work}/lake", f"{work}/quarantine")
    return landing.read_lake(spark, f"{work}/lake")


def pack_landed_documents(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Pack usable documents into lake files that roll at 512 KiB, and list these files."""
    return packing.pack_landed_documents(landing.all_landed(spark, data_dir), out or fresh_work_dir(spark, "packed"))


def duplicate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once into a landing folder."""
    return landing.duplicate_landed_files(landing.all_landed(spark, data_dir))


def late_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed more than an hour after their poll."""
    return landing.late_landed_files(landing.all_landed(spark, data_dir), 60)


def poll_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The poll grid of every feed for the dates the landed data covers."""
    return polling.poll_schedule(landing.all_landed(spark, data_dir))


def poll_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collector's request per poll tick."""
    return polling.poll_requests(polling.poll_schedule(landing.all_landed(spark, data_dir)))


def missing_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll ticks without a usable landed snapshot."""
    return polling.missing_polls(landing.all_landed(spark, data_dir))


# ---------------------------------------------------------------------------
# Route plans and places


def _plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_plans")


def route_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit of every route plan."""
    return routes.route_visits(_plans(spark, data_dir))


def route_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per driver of every route plan."""
    return routes.route_fleet(_plans(spark, data_dir))


def route_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per driver and stop, in route order."""
    return routes.route_stops(_plans(spark, data_dir))


def route_stop_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops with their visit's window, duration and load."""
    return routes.route_stop_details(_plans(spark, data_dir))


def route_plan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery window, shift and capacity that a route plan breaks."""
    return routes.route_plan_check(_plans(spark, data_dir))


def route_delivery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per plan."""
    return routes.route_delivery_totals(_plans(spark, data_dir))


def route_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The per-plan route report, with the visit, fleet and stop-detail tables written."""
    return routes.write_route_report(_plans(spark, data_dir), out or fresh_work_dir(spark, "routes"))


def nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest known address within 0.002 degrees of each distinct airport taxi position."""
    points = tx.airport_sightings(tx.taxi_positions(_taxi(spark, data_dir)))
    return places.nearest_place(points, read_table(spark, data_dir, "places"), radius=0.002)


def publish_service_outputs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write all outputs of the service in one run and report rows and totals per output and date.

    ``out`` keeps the outputs of every run and may hold earlier ones. The new set becomes current as a whole.
    """
    def write(folder: str) -> DataFrame:
        day = lambda column: F.substring(F.col(column).cast("string"), 1, 10)
        surcharge = hourly_surcharge(spark, data_dir, f"{folder}/surcharge")
        frames = dashboard_frames(spark, data_dir, f"{folder}/frames")
        counts = taxi_count_extract(spark, data_dir, f"{folder}/taxi_counts")
        flights = flight_extract(spark, data_dir, f"{folder}/flights")
        verdicts = landing.validate_landed_files(landing.all_landed(spark, data_dir)).where("verdict <> 'ok'")
        writers.write_quarantine(verdicts, f"{folder}/quarantine")
        hours = frames.withColumn("date_hour", F.concat_ws("T", "date", F.lpad(F.col("hour").cast("string"), 2, "0")))
        points = dashboard.taxi_geojson_frames(hours, _taxi(spark, data_dir))
        dashboard.write_geojson_frames(points, f"{folder}/geojson")
        parts = [publishing.by_date("surcharge", surcharge, day("date_hour"), "surcharge"), publishing.by_date("frames", frames, day("date"), "surcharge"),
                 publishing.by_date("taxi_counts", counts, day("timestamp"), "count"), publishing.by_date("flights", flights, day("arrival_time"), "duration"),
                 publishing.by_date("quarantine", spark.read.parquet(f"{folder}/quarantine"), day("landed_at"), None)]
        report = parts[0]
        for part in parts[1:]:
            report = report.unionByName(part)
        return report

    return publishing.publish(spark, out or fresh_work_dir(spark, "outputs"), write)


# ---------------------------------------------------------------------------
# Approximate statistics, clustering and forecasting


def approx_hourly_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct in-box taxi positions per hour."""
    return approx.approx_hourly_distinct_points(_taxi(spark, data_dir))


def approx_daily_supply_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of in-box sightings per snapshot, per day."""
    return approx.approx_daily_supply_quantiles(_taxi(spark, data_dir))


def approx_feed_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of the feed timestamps' lag behind the poll, per feed and day."""
    return approx.approx_feed_lag_quantiles(_taxi(spark, data_dir), _rain(spark, data_dir))


def taxi_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five hotspots of waiting taxis inside the airport box."""
    return hotspots.taxi_hotspot_clusters(_taxi(spark, data_dir), k=5)


def hourly_supply_forecast(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Next-hour forecast of airport taxi supply and arriving seats; learns from the hourly series that it stores first."""
    out = out or fresh_work_dir(spark, "supply-forecast")
    taxis, passengers = _written(hourly_taxi_supply(spark, data_dir), f"{out}/taxis"), _written(hourly_passengers(spark, data_dir), f"{out}/passengers")
    return forecast.hourly_supply_forecast(taxis, passengers)


# ---------------------------------------------------------------------------
# Stored tables and schema inference (state lives under the session's checkpoint folder)


def _first_poll_date(spark: SparkSession, data_dir: str) -> str:
    row = _taxi(spark, data_dir).where(F.col("polled_at").isNotNull()).agg(
        F.to_date(F.min("polled_at")).cast("string").alias("d")).first()
    return row["d"]


def _stored_by_date(spark: SparkSession, data_dir: str) -> str:
    """A new store of all deliveries with its date index, filled in three landed_at runs."""
    feeds = _taxi(spark, data_dir), _flights(spark, data_dir), _rain(spark, data_dir)
    store, since = fresh_work_dir(spark, "date-index"), None
    for cutoff in incremental.landed_cutoffs(spark, list(feeds), runs=3):
        date_index.add_deliveries(store, *[incremental.landed_between(f, since, cutoff) for f in feeds])
        since = cutoff
    return store


def landed_date_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dates that the records of each landed file belong to, from an index that grows with every run."""
    return date_index.landed_date_index(spark, _stored_by_date(spark, data_dir))


def hourly_surcharge_date_range(spark: SparkSession, data_dir: str, from_date: str | None = None,
                                to_date: str | None = None, documents: str | None = None) -> DataFrame:
    """Recompute the surcharge for a range of dates (default: the first polled date) and replace them in the store.

    ``documents`` is a store of deliveries with a date index, by default a new one with all of them. Only the files that
    it lists for these dates are read.
    """
    from_date = from_date or _first_poll_date(spark, data_dir)
    to_date = to_date or from_date
    fresh = date_index.surcharge_for_dates(spark, documents or _stored_by_date(spark, data_dir), _seats(spark, data_dir), from_date, to_date)
    stored = incremental.replace_dates(spark, fresh_work_dir(spark, "surcharge-store"), fresh, from_date, to_date)
    return stored.where(date_of_hour("date_hour").between(from_date, to_date))


def surcharge_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly landed files into a stored surcharge table over three landed_at runs."""
    taxi, flights, rain = _taxi(spark, data_dir), _flights(spark, data_dir), _rain(spark, data_dir)
    cutoffs = incremental.landed_cutoffs(spark, [taxi, flights, rain], runs=3)
    store = fresh_work_dir(spark, "surcharge-merge")
    return incremental.surcharge_incremental_merge(spark, store, taxi, flights, rain, _seats(spark, data_dir), cutoffs)


def hourly_surcharge_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals per landing date, kept in a store to which each of three landed_at runs adds its new files."""
    feeds = _taxi(spark, data_dir), _flights(spark, data_dir), _rain(spark, data_dir)
    store = fresh_work_dir(spark, "hourly-state")
    for cutoff in incremental.landed_cutoffs(spark, list(feeds), runs=3):
        incremental.add_new_files(spark, store, *feeds, _seats(spark, data_dir), cutoff)
    return incremental.read_current(spark, store, hourly_state.STATE_SCHEMA)


def surcharge_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late files changed each hour's surcharge after it was first known, from the stored hourly totals."""
    return hourly_state.surcharge_restatements(hourly_surcharge_state(spark, data_dir))


def flight_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current status per flight, merged batch by batch into a stored table."""
    flights = _flights(spark, data_dir)
    cutoffs = incremental.landed_cutoffs(spark, [flights], runs=3)
    store = fresh_work_dir(spark, "flight-upsert")
    return incremental.flight_status_upsert(spark, store, flights, cutoffs)


def infer_snapshot_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged inferred schema per feed, flattened into field paths and types."""
    feeds = {"taxi": _taxi(spark, data_dir), "rain": _rain(spark, data_dir), "flight": _flights(spark, data_dir)}
    return inference.inferred_schema_table(spark, feeds)
