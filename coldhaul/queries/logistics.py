"""Reports on deliveries, the cold chain and fleet telemetry."""

from pyspark.sql import DataFrame, SparkSession

from coldhaul.queries.dataset import Dataset
from coldhaul.reports import cold_chain, deliveries, estimates, networks, telemetry
from coldhaul.schemas import ORDERS, PRODUCTS, TELEMETRY


def order_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its delivery attempts and their delays."""
    data = Dataset(spark, data_dir)
    return deliveries.join_order_deliveries(data.clean(ORDERS), data.deliveries())


def order_delivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose status or timestamp conflicts with their delivery records."""
    data = Dataset(spark, data_dir)
    return deliveries.status_conflicts(data.typed(ORDERS), data.deliveries())


def vehicle_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readings, alerts and deliveries per vehicle."""
    data = Dataset(spark, data_dir)
    return deliveries.activity_by_vehicle(data.telemetry(), data.deliveries())


def delivery_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time rate and delay percentiles by zone and month."""
    return deliveries.punctuality(Dataset(spark, data_dir).deliveries())


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's lateness with the baseline for the zones and hours they serve."""
    return deliveries.score_drivers(Dataset(spark, data_dir).deliveries())


def delivery_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order-to-delivery hours and repeat attempts by delivery service and month."""
    data = Dataset(spark, data_dir)
    return deliveries.lead_time_summary(
        data.typed(ORDERS), data.typed(PRODUCTS), data.deliveries()
    )


def delivery_backlog_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count due and overdue deliveries by zone and hour."""
    return deliveries.hourly_backlog(Dataset(spark, data_dir).deliveries())


def delivery_cold_chain_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery's exposure using the preceding two hours of vehicle telemetry."""
    data = Dataset(spark, data_dir)
    return cold_chain.classify_exposure(data.deliveries(), data.telemetry())


def delivery_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle's last known position at each handover, as proof of delivery."""
    data = Dataset(spark, data_dir)
    return cold_chain.last_positions(data.deliveries(), data.telemetry())


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the revenue of orders delivered after a temperature alert, by product category."""
    data = Dataset(spark, data_dir)
    return cold_chain.exposed_revenue(
        data.clean(ORDERS), data.typed(PRODUCTS), data.deliveries(), data.telemetry()
    )


def alert_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings, alerts and alerting vehicles per grid cell and week."""
    return telemetry.heatmap(Dataset(spark, data_dir).telemetry())


def temperature_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive critical readings, with their start, end, peak and recovery."""
    return telemetry.excursions(Dataset(spark, data_dir).telemetry())


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's trips, with distance driven and stationary time."""
    return telemetry.trips(Dataset(spark, data_dir).telemetry())


def vehicle_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's daily time-weighted mean and mean kinetic temperature."""
    return telemetry.daily_temperature(Dataset(spark, data_dir).telemetry())


def telemetry_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each vehicle's temperature to five-minute intervals, filling short gaps."""
    return telemetry.resample(Dataset(spark, data_dir).telemetry())


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tracker failure indicators per vehicle and day."""
    return telemetry.tracker_health(Dataset(spark, data_dir).telemetry())


def nearest_relief_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each alert, find the nearest healthy vehicle that could have taken over the cargo."""
    return telemetry.relief_vehicles(Dataset(spark, data_dir).telemetry())


def alert_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster grid cells with high alert counts into hotspots of arbitrary shape."""
    return networks.hotspots(Dataset(spark, data_dir).telemetry())


def driver_vehicle_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drivers and vehicles into pools that can be scheduled independently."""
    return networks.crew_pools(Dataset(spark, data_dir).deliveries())


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shortest paths by observed travel time from the busiest grid cell to all others."""
    return networks.travel_times(Dataset(spark, data_dir).telemetry())


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of temperature, per vehicle and for the fleet."""
    return estimates.temperature_quantiles(Dataset(spark, data_dir).telemetry())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent customers, products and vehicles in their source feeds."""
    data = Dataset(spark, data_dir)
    return estimates.heavy_hitters(
        {
            f"{spec.name}.{key.column}": data.raw(spec.name).select(key.column)
            for spec in (ORDERS, TELEMETRY)
            for key in spec.foreign_keys
        }
    )
