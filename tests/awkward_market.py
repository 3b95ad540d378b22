"""Random market data covering the edge cases the schemas allow. All corrupted files and values are synthetic."""

from datetime import date
from math import inf, nan
from random import Random

from daybars.schemas import BAR_FIELDS
from tests.tables import SHARD_HEADER, SUSPENDED, TRADING, timestamp_at, october

EDGE_CASE_SYMBOLS = [
    "a.XA",
    "A.XA",
    "A.XA ",
    "",
    "B_1",
    "x,y",
    "é/..",
    "😀",
    "ｚ",
    ".hid",
    "~5%+",
    'q"\n',
    "007",
]
SYMBOLS = [*EDGE_CASE_SYMBOLS, *(f"{i:06d}.XB" for i in range(17))]
NAMES = ["Plain"] * 12 + [
    None,
    "",
    " ",
    "*ST Gone",
    "Best",
    "BEST",
    "ＳＴ",
    'Say, "B"\r\nnext\\',
]
STATUSES = [TRADING] * 30 + [
    SUSPENDED,
    SUSPENDED,
    "",
    " ",
    f"{TRADING} ",
    'halt, "late"\n',
]
INDUSTRIES = ["machinery", "metals", "Metals", "metals ", 'odd, "one"\nout']
DAYS = [day for day in range(-12, 56) if october(day).weekday() < 5]

NUMBER_CELLS = [
    "",
    "nan",
    "inf",
    "-inf",
    "None",
    "--",
    "1e999",
    " 1.5",
    "1.5 ",
    "1d",
    "0x10",
    "1_0",
    "１",
]
NUMBER_CELLS += [
    "1.",
    ".5",
    "+1",
    "-0",
    "1E0",
    "1.0",
    "2.5e+3",
    "3000000000",
    "9007199254740993",
    "1e30",
]
DATE_CELLS = [
    "",
    "NaT",
    "20200230",
    "2020-13-01",
    "2020-1-5",
    "2020-1020",
    " 20201020",
    "2020-10-20 00:00",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table."""
    rng = Random(seed)
    bars = [
        bar
        for i, symbol in enumerate(SYMBOLS)
        for bar in _generate_history(rng, symbol, theme=i % 3)
    ]
    quotes = [
        {
            **(bar if rng.random() < 0.8 else _corrupt_bar(rng, bar)),
            "landed_at": timestamp_at(rng.randrange(-4, 4) * 150.25),
        }
        for bar in bars
        for _ in range(rng.choice([1, 1, 2, 4]))
    ]
    rng.shuffle(quotes)
    feed = [
        _corrupt_bar(rng, bar)
        for bar in bars
        if bar["trade_date"] > october(5) and rng.random() < 0.9
    ]
    catalogue = [("industry", name) for name in INDUSTRIES] + [
        ("index", "east"),
        ("universe", "all"),
    ]
    return {
        "quotes": [
            {**row, "quote_id": (i - 50) * 2**45} for i, row in enumerate(quotes)
        ],
        "feed_bars": _with_duplicates(rng, feed),
        "shard_files": _generate_files(
            rng,
            {_generate_shard_name(rng, symbol): symbol for symbol in SYMBOLS[:-4] * 3},
        ),
        "symbol_files": _generate_files(
            rng,
            {
                symbol + rng.choice([".csv"] * 6 + [".CSV", ".csv.bak"]): symbol
                for symbol in SYMBOLS
            },
        ),
        "sector_catalogue": [
            {"sector_id": f"s{i}", "scheme": scheme, "sector": sector}
            for i, (scheme, sector) in enumerate(catalogue)
        ],
        "constituents": _generate_constituents(rng, sectors=len(catalogue) + 1),
        "industry_members": _generate_members(rng, INDUSTRIES, 0.35),
        "index_members": _generate_members(rng, ["east", "south"], 0.4),
        "universe_members": _generate_members(rng, ["all", "growth"], 0.8),
        "analysis_requests": [
            {**request, "request_id": (i - 10) * 1000}
            for i, request in enumerate(
                _with_duplicates(rng, [_generate_request(rng) for _ in range(60)])
            )
        ],
    }


def _generate_history(rng: Random, symbol: str, theme: int) -> list[dict]:
    """Generate a symbol's bars, with most limit-ups on dates shared by symbols of the same ``theme``."""
    theme_days = Random(theme).sample(DAYS, 6 + 6 * theme) if rng.random() < 0.7 else []
    bars = []
    for day in DAYS[rng.choice([0, 0, 0, 0, 25, 45]) :]:
        is_limit_up = rng.random() < (0.97 if day in theme_days else 0.03)
        close = round(rng.uniform(9, 11), rng.choice([0, 2, 3]))
        limit_price = close if is_limit_up else close + 1
        bar = {
            "symbol": symbol,
            "trade_date": october(day),
            "amt": rng.choice(
                [0.0, -3e5, 4e5, 5e5, 1.25e7, 3.75e7, 1.25e7, rng.uniform(1e6, 1e9)]
            ),
            "chg": (
                0.9 if is_limit_up else rng.choice([0.0, -0.0, 0.1, -0.1, 0.25, -0.3])
            ),
            "high_price": rng.choice([close, close, limit_price, limit_price - 1e-6]),
            "low_price": close - rng.choice([0, 0.5, 0.5, -0.1]),
            "close_price": close,
            "trade_status": rng.choice(STATUSES),
            "limit_price": limit_price,
            "limit_flag": 1 if is_limit_up else rng.choice([0, 0, 0, -1]),
            "volume": rng.choice([None, 0, 100, 2**40]),
        }
        if rng.random() < 0.95:
            bars.append(bar)
    return bars


def _corrupt_bar(rng: Random, bar: dict) -> dict:
    corrupt_values = {"trade_status": [None, ""], "limit_flag": [None, 2]}
    fields = rng.sample(BAR_FIELDS, rng.choice([0, 1, 1, 1, 2, 8]))
    return {
        **bar,
        **{
            name: rng.choice(corrupt_values.get(name, [None, nan, inf, -inf, 0.0]))
            for name in fields
        },
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 4)


def _generate_members(rng: Random, sectors: list[str], fraction: float) -> list[dict]:
    pairs = [
        (symbol, sector) for symbol in [*SYMBOLS, "unquoted"] for sector in sectors
    ]
    rows = [
        {"symbol": symbol, "sector": sector, "sec_name": rng.choice(NAMES)}
        for symbol, sector in pairs
    ]
    return _with_duplicates(rng, [row for row in rows if rng.random() < fraction])


def _generate_constituents(rng: Random, sectors: int) -> list[dict]:
    rows = [
        {"sector_id": f"s{i}", "snapshot_date": october(day), "symbol": symbol}
        for i in range(sectors)
        for day in rng.sample([-5, 10, 20, 34, 48, 49, 60], 5)
        for symbol in rng.sample(SYMBOLS, 24)
    ]
    return _with_duplicates(
        rng, [{**row, "sec_name": rng.choice(NAMES)} for row in rows]
    )


def _generate_date_text(rng: Random, day: date, malformed_rate: float) -> str:
    return rng.choice(
        DATE_CELLS
        if rng.random() < malformed_rate
        else [f"{day:%Y%m%d}", day.isoformat()]
    )


def _generate_shard_name(rng: Random, symbol: str) -> str:
    start, end = (
        _generate_date_text(
            rng, october(rng.choice([1, 9, 10, 19, 30, 48, 48, 55])), 0.05
        )
        for _ in "ab"
    )
    return f"{symbol}_{start}_{end}{rng.choice(['.csv'] * 15 + ['.CSV', '.csv.tmp', '_copy.csv'])}"


def _generate_files(rng: Random, symbols_by_name: dict[str, str]) -> list[dict]:
    return [
        {
            "file_name": name,
            "landed_at": timestamp_at(rng.randrange(-4, 4) * 150.25),
            "csv_text": _generate_csv(rng, symbol),
        }
        for name, symbol in symbols_by_name.items()
    ]


def _generate_csv(rng: Random, symbol: str) -> str:
    header = SHARD_HEADER.split(",")[1:] + rng.sample(
        ["WIND_CODE", "VOLUME", "AMT", "", "NOTE"], 2
    )
    rng.shuffle(header)
    header = [rng.choice([""] * 15 + ["DATE"]), *header[rng.random() < 0.1 :]]

    def generate_cell(column: str) -> str:
        if "CODE" in column:
            return symbol if rng.random() < 0.9 else rng.choice(SYMBOLS)
        if column == "TRADE_STATUS":
            return rng.choice(STATUSES)
        return (
            rng.choice(NUMBER_CELLS)
            if rng.random() < 0.3
            else str(rng.choice([0, 1, 1.0, 9.5, 2e8]))
        )

    lines = [",".join(header)]
    for day in rng.choices(DAYS[20:40], k=rng.choice([0, 12, 25])):
        line = ",".join(
            [
                _generate_date_text(rng, october(day), 0.1),
                *map(generate_cell, header[1:]),
            ]
        )
        lines.append(
            rng.choice([line] * 15 + ["", " ", line[:30], f"{line},", lines[0]])
        )
    newline = rng.choice(["\n", "\r\n"])
    text = (
        rng.choice(["", "", "\N{ZERO WIDTH NO-BREAK SPACE}"])
        + newline.join(lines)
        + rng.choice(["", newline])
    )
    return rng.choice([text] * 20 + ["", newline])


def _generate_request(rng: Random) -> dict:
    def generate_date_bound(day: int) -> str | None:
        return rng.choice(
            [None, "", *[_generate_date_text(rng, october(day), 0.15)] * 4]
        )

    symbol_list = ",".join(
        rng.choices([*SYMBOLS, "unknown", " 007"], k=rng.choice([1, 5, 40]))
    )
    return {
        "requested_at": timestamp_at(-rng.uniform(200, 900)),
        "start_text": generate_date_bound(rng.randrange(-20, 30)),
        "end_text": generate_date_bound(rng.randrange(15, 60)),
        "symbol_list": rng.choice(
            [None, "", ",", symbol_list, symbol_list, symbol_list]
        ),
    }
