"""Default parameters of the churn workload.

Every function takes these as keyword arguments; the values here are the
defaults a data team starts from.
"""

# Days after the cutoff in which a user must watch something to count as retained.
HORIZON_DAYS = 14
# Horizons compared side by side.
HORIZONS = (14, 30)
# Days before the cutoff that feed the behaviour features.
FEATURE_WINDOW_DAYS = 30
# Nested trailing windows, in days, for counts, minutes and engagement.
TRAILING_WINDOWS = (7, 14, 30)
# Size of the global genre and device vocabularies that become share columns.
TOP_GENRES = 10
TOP_DEVICES = 5
# Plausible ranges; values outside them are treated as missing.
MAX_WATCH_RATIO = 3.0
# Lower-cased, trimmed words read as "true" by the own-production flag parser.
TRUE_WORDS = ("true", "t", "yes", "y")
# Seeded hold-out and cross-validation.
SEED = 42
TEST_FRACTION = 0.2
FOLDS = 5
# Cohort reports.
HEAVY_QUANTILE = 0.8
MIN_COHORT_USERS = 30
QUANTILE_BINS = 10
# Models.
LOGISTIC_MAX_ITER = 2000
FOREST_TREES = 400
FOREST_MIN_LEAF = 5
FOREST_MAX_ROWS = 200_000  # labelled users a forest is fitted on at most
FOREST_MAX_DEPTH = 30
TOP_PREDICTORS = 10
# Columns that never become model features.
NON_FEATURE_COLUMNS = (
    "user_id", "ingest_seq", "churn", "sessions_in_horizon", "horizon_days",
    "feature_window_days", "cutoff_date", "last_watch_in_feat", "last_watch",
)
