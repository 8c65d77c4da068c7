"""Declared schemas of the staging and published tables."""

import re

from pyspark.sql import types as T

_SIMPLE = {
    "STRING": T.StringType(), "INT": T.IntegerType(), "BIGINT": T.LongType(),
    "SMALLINT": T.ShortType(), "DOUBLE": T.DoubleType(), "FLOAT": T.FloatType(),
    "BOOLEAN": T.BooleanType(), "DATE": T.DateType(), "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def columns(spec: str) -> T.StructType:
    """Schema from ``name TYPE, ...`` text, for the flat types that tables declare here."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec.strip()):
        name, kind = part.split(None, 1)
        kind = kind.strip().upper()
        dec = re.fullmatch(r"DECIMAL\((\d+),\s*(\d+)\)", kind)
        dtype = T.DecimalType(int(dec.group(1)), int(dec.group(2))) if dec else _SIMPLE[kind]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)

STAGING_EVENTS = columns(
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession INT, "
    "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, "
    "page STRING, registration BIGINT, sessionId BIGINT, song STRING, status INT, "
    "ts BIGINT, userAgent STRING, userId BIGINT")

STAGING_SONGS = columns(
    "artist_id STRING, artist_latitude DOUBLE, artist_location STRING, "
    "artist_longitude DOUBLE, artist_name STRING, duration DOUBLE, num_songs INT, "
    "song_id STRING, title STRING, year INT")

SONGPLAYS = columns(
    "songplay_id BIGINT, start_time TIMESTAMP_NTZ, user_id BIGINT, level STRING, "
    "song_id STRING, artist_id STRING, session_id BIGINT, location STRING, user_agent STRING")

USERS = columns(
    "user_id BIGINT, first_name STRING, last_name STRING, gender STRING, level STRING")

SONGS = columns(
    "song_id STRING, title STRING, artist_id STRING, year INT, duration DOUBLE")

ARTISTS = columns(
    "artist_id STRING, name STRING, location STRING, latitude DOUBLE, longitude DOUBLE")

TIMES = columns(
    "start_time TIMESTAMP_NTZ, hour INT, day INT, week INT, month INT, year INT, weekday INT")

REVENUE = columns("date TIMESTAMP_NTZ, revenue DECIMAL(5,2)")

DIM_DATE = columns(
    "date_key INT, date DATE, year SMALLINT, quarter SMALLINT, month SMALLINT, "
    "day SMALLINT, week SMALLINT, is_weekend BOOLEAN")

DIM_CUSTOMER = columns(
    "customer_key BIGINT, customer_id BIGINT, first_name STRING, last_name STRING, "
    "email STRING, address STRING, address2 STRING, district STRING, city STRING, "
    "country STRING, postal_code STRING, phone STRING, active SMALLINT, "
    "create_date TIMESTAMP_NTZ, start_date DATE, end_date DATE")

DIM_MOVIE = columns(
    "movie_key BIGINT, film_id BIGINT, title STRING, description STRING, release_year INT, "
    "language STRING, original_language STRING, rental_duration SMALLINT, length SMALLINT, "
    "rating STRING, special_features STRING")

DIM_STORE = columns(
    "store_key BIGINT, store_id BIGINT, address STRING, address2 STRING, district STRING, "
    "city STRING, country STRING, postal_code STRING, manager_first_name STRING, "
    "manager_last_name STRING, start_date DATE, end_date DATE")

FACT_SALES = columns(
    "sales_key BIGINT, date_key INT, customer_key BIGINT, movie_key BIGINT, "
    "store_key BIGINT, sales_amount DECIMAL(5,2)")

TRIPS = columns(
    "trip_id BIGINT, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, bikeid BIGINT, "
    "tripduration DECIMAL(16,2), from_station_id BIGINT, from_station_name STRING, "
    "to_station_id BIGINT, to_station_name STRING, usertype STRING, gender STRING, "
    "birthyear INT")

STATION_TRAFFIC = columns(
    "station_id BIGINT, station_name STRING, num_departures BIGINT, num_arrivals BIGINT")

# Raw listening-history files: 17 positional fields, the staged event columns
# without the user agent, in the event log's order.
RAW_HISTORY = columns(
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession INT, "
    "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, "
    "page STRING, registration BIGINT, sessionId BIGINT, song STRING, status INT, "
    "ts BIGINT, userId BIGINT")

# Positions kept in the consolidated history file, and its columns.
HISTORY_POSITIONS = [0, 2, 3, 4, 5, 6, 7, 8, 12, 13, 16]
HISTORY = columns(
    "artist STRING, firstName STRING, gender STRING, itemInSession INT, lastName STRING, "
    "length DOUBLE, level STRING, location STRING, sessionId BIGINT, song STRING, "
    "userId BIGINT")

KEYED_HISTORY = columns(
    "artist STRING, first_name STRING, last_name STRING, length FLOAT, song_title STRING, "
    "sessionId BIGINT")

NAMES = columns("FirstName STRING, LastName STRING")

#: Batches of payments that the rental tables hold, by the hash of their rows.
PAYMENT_BATCHES = columns("batch STRING")
