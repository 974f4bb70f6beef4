"""Default settings shared across jobs. Each can be overridden through job arguments."""

# Seasons to load, oldest first.
SEASONS = ("20212022", "20222023", "20232024", "20242025", "20252026")

# Number of previous games in a team's rolling form window.
FORM_WINDOW = 10

# First season of the test set. Models are trained on earlier seasons.
FIRST_TEST_SEASON = "20242025"

# Event-time partition granularity for tables that streaming jobs repeatedly rewrite.
STREAM_PERIOD = "week"
