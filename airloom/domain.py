"""Column names, codes and default settings for the sensor network.

Column names follow the Spanish feeds: ``estacion`` is a station, ``magnitud`` the code of a measured
quantity, ``valor`` a value, ``fecha`` a traffic file's hour and ``meteo`` weather.
"""

SERIES_KEY = ["estacion", "magnitud"]
SERIES_HOUR_KEY = [*SERIES_KEY, "ts"]

# A wide-format row holds one day of a series as 24 (value, flag) column pairs.
HOURS = range(1, 25)
HOUR_COLUMNS = [f"{prefix}{hour:02d}" for hour in HOURS for prefix in "hv"]
VALID_FLAG = "V"

# Codes for wind speed, wind direction, temperature, humidity, pressure and precipitation.
WEATHER_CODES = {"vv": 81, "dv": 82, "t": 83, "hr": 86, "pb": 87, "p": 89}
WEATHER_COLUMNS = list(WEATHER_CODES)

# The weather catalogue has one flag column per variable, set if the station measures it.
CAPABILITY_COLUMNS = [f"{name}_{code}" for name, code in WEATHER_CODES.items()]
CAPABILITY_FLAG = "X"

# Traffic flow, occupancy and load.
TRAFFIC_COLUMNS = ["intensidad", "ocupacion", "carga"]
WEIGHTED_TRAFFIC_COLUMNS = [f"{measure}_w" for measure in TRAFFIC_COLUMNS]

# Distances between air stations and traffic sensors, in metres.
SEARCH_RADIUS_M = 400
RING_RADII_M = (100, 200, 300)
TRAFFIC_RADIUS_M = 300
TRAFFIC_DECAY_M = 150

TARGET_CODE = 12
LIVE_HOURS = 48
HISTORY_MONTHS = 6
REPORT_DAYS = 7
MAX_REPORT_DAYS = 30
MIN_TRAINING_ROWS = 100
TRAIN_FRACTION = 0.8

# Feature columns of every station model, in feature vector order.
MODEL_INPUTS = [
    "vv",
    "dv",
    "t",
    "hr",
    "pb",
    "p",
    "hour_sin",
    "hour_cos",
    "month_sin",
    "month_cos",
    "weekend",
    "valor_lag1",
    "valor_lag3",
    "valor_lag12",
    "valor_lag24",
    "valor_roll3",
    "valor_roll12",
    "valor_roll24",
    "valor_std3",
    "valor_std6",
    "valor_std12",
    "valor_std24",
    "valor_diff1",
    "valor_diff24",
    "vv_lag1",
    "dv_lag1",
    "dow_sin",
    "dow_cos",
]
