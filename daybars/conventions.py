"""Market-specific codes, labels and reporting units."""

# The only status that means a share traded. Any other status, including null, counts as suspended.
TRADING_STATUS = "交易"

# Substring in the names of special treatment shares, which have narrower price limits.
SPECIAL_TREATMENT_MARKER = "ST"

# The value of limit_flag on a bar that closed at the upper price limit.
LIMIT_UP_FLAG = 1

# Report labels: up, down, flat, and the main indices combined.
UP_LABEL = "上涨"
DOWN_LABEL = "下跌"
FLAT_LABEL = "平"
INDEX_LABEL = "大盘"

# Turnover is reported in units of 100 million yuan. The epsilon makes exact halves round up.
TURNOVER_UNIT = 1e8
TURNOVER_EPSILON = 1e-8

# Report window length in calendar days when no start date is given.
DEFAULT_WINDOW_DAYS = 30

# Supported membership list types.
SCHEMES = ("industry", "index", "universe")
