"""Column, series and split names shared across the library."""

ZONE = "zone_id"
SERIES = "series"
MODEL = "model"
VALUE = "value"
SPLIT = "split"
TIME_ZONE = "tz_name"

# UTC is the key for storage, joins and checks. Local time is only used for calendar logic.
TIMESTAMP = "delivery_start_utc"
LOCAL_TIME = "delivery_start_local"
LOCAL_DATE = "delivery_date_local"
# The first day of the delivery month.
MONTH = "delivery_month"
HOUR_OF_DAY = "hour_of_day"
ORIGIN = "forecast_origin_utc"

# The actual and predicted price.
TARGET = "target"
PREDICTION = "y_pred"

SERIES_KEY = [ZONE, SERIES]
POINT_KEY = [ZONE, SERIES, TIMESTAMP]

PRICES = "da_prices"
LOAD = "load"
WIND = "wind"
SOLAR = "solar"
FUNDAMENTALS = (LOAD, WIND, SOLAR)
ALL_SERIES = (PRICES, *FUNDAMENTALS)

TRAIN = "train"
VALIDATION = "validation"
HOLDOUT = "holdout"
SPLITS = (TRAIN, VALIDATION, HOLDOUT)

# The external model used by the trading desk, and the baseline for evaluating all models.
INCUMBENT = "incumbent"
SEASONAL_NAIVE = "seasonal_naive"
