"""DuckDB reference queries for the staging views."""

from martflow.plans.common_sql import (
    day,
    field,
    integer,
    number,
    normalize_borough,
    time,
    trim_to_null,
)

STAGE_COMPLAINTS = f"""
    SELECT unique_key, created_date AS created_at, closed_date AS closed_at, due_date AS due_at,
        updated_at, complaint_type, descriptor, {trim_to_null("borough")} AS borough, status,
        resolution_description, CAST(created_date AS DATE) AS complaint_date
    FROM landed_complaints
"""

STAGE_NOISE = f"""
    SELECT unique_key, {time(field("created_date"))} AS created_at,
        {time(field("closed_date"))} AS closed_at, {time(field("due_date"))} AS due_at,
        freshness_at AS updated_at, {field("complaint_type")} AS complaint_type,
        {field("descriptor")} AS descriptor, {trim_to_null(field("borough"))} AS borough,
        {field("status")} AS status, {field("resolution_description")} AS resolution_description,
        {day("created_date")} AS complaint_date
    FROM landed_noise
"""

STAGE_TRIPS = f"""
    SELECT trip_id, freshness_at AS pickup_at, {time(field("tpep_dropoff_datetime"))} AS dropoff_at,
        {integer(field("passenger_count"))} AS passenger_count,
        {number(field("trip_distance"))} AS trip_distance,
        {number(field("fare_amount"))} AS fare_amount,
        {number(field("total_amount"))} AS total_amount, CAST(freshness_at AS DATE) AS trip_date
    FROM landed_trips
"""

STAGE_CRASHES = f"""
    SELECT collision_id, {time(field("crash_date"))} AS crash_at,
        {normalize_borough(field("borough"))} AS borough,
        {integer(field("number_of_persons_injured"))} AS persons_injured,
        {integer(field("number_of_persons_killed"))} AS persons_killed,
        {day("crash_date")} AS crash_date, _loaded_at
    FROM landed_crashes
"""
