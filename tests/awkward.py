"""Small edge-case tables covering ties, boundary values, nulls, duplicates and one skewed key.

All data is synthetic, including the deliberately corrupted text.
"""

import math
import random
from datetime import date
from itertools import product
from pathlib import Path

from pricelake.settings import FUTURES_REGION
from tests.tables import day, to_decimal, write_tables

NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
BYTE_ORDER_MARK = chr(0xFEFF)
COMBINING_ACUTE = chr(0x301)
FULLWIDTH_A = chr(0xFF41)
EAR_OF_RICE = chr(0x1F33E)

FUTURES, UNKNOWN_ID = 7, 999
LOCAL_REGIONS = range(11, 19)

SHORT_SERIES = {
    "on the band": [100] * 17 + [100.01, 99.99],
    "one spike": [5] * 10 + [500],
    "masked spikes": [10, 10.1] * 20 + [12, 30, 900],
    "on the fence": [1, 2, 3, 4, 7],
    "quartiles": [1, 2, 3, 10],
    "half cents": [0.01, 0.02],
    "negative half": [-0.01, -0.02],
    "around zero": [-1, 0, 1] * 12,
    "zero base": [0] * 31 + [5] * 29,
    "single": [5],
    "Single": [-5],
    "unpriced": [None] * 3,
    "ends unpriced": list(range(1, 41)) + [None] * 35,
    "huge": [99999999.99, 99999999.98] * 8 + [99999999.5],
    "wide": [99999999.99, -99999999.99, 0],
    "": [1, 2],
    "café": [3, 4],
    FULLWIDTH_A: [3, 4],
    EAR_OF_RICE: [3, 4],
}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all edge-case tables. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    ids, facts = _generate_facts(rng)
    regions = [
        (key, f"praça {key}", "MT" if key % 2 else None) for key in LOCAL_REGIONS
    ]
    return write_tables(
        output_dir,
        dim_commodity=[
            (key, name, None if key % 2 else name, None) for name, key in ids.items()
        ],
        dim_regiao=[(FUTURES, FUTURES_REGION, None), (30, "r" * 101, "ABC"), *regions],
        fato_preco=facts,
        raw_quotes=_generate_raw_quotes(rng),
        staged_facts=_generate_staged_facts(rng, ids),
        selections=_generate_selections(list(ids)),
        instruments=[
            (" Soja", "S"),
            ("soja", "R"),
            ("milho", "S"),
            ("x" * 51, "R"),
            ("lost", "L"),
        ],
        daily_bars=_generate_daily_bars(rng),
        bar_files=_generate_bar_files(),
        snapshot_files=[("a/commodities_1.csv", f"{BYTE_ORDER_MARK}commodity\nsoja\n")],
    )


def _generate_facts(rng: random.Random) -> tuple[dict[str, int], list[tuple]]:
    days = range(-70, 310)
    market_returns = {offset: rng.gauss(0, 0.01) for offset in days}

    def random_walk(beta: float, noise_stddev: float) -> dict[int, float]:
        log_price, prices = math.log(200), {}
        for offset in days:
            log_price += beta * market_returns[offset] + rng.gauss(0, noise_stddev)
            prices[offset] = round(math.exp(log_price), 2)
        return prices

    lead_prices = random_walk(1, 0.001)
    series = {
        name: dict(enumerate(prices)) for name, prices in SHORT_SERIES.items()
    } | {
        "dominant": random_walk(0.5, 0.01),
        "lead": lead_prices,
        "lead copy": lead_prices,
        "follower": random_walk(1, 0.002) | {100: 2000, 150: None, 200: -200},
        "contrary": random_walk(-1, 0.002),
        "constant": dict.fromkeys(days, 10.1),
        "thin": {
            offset: price
            for offset, price in random_walk(0, 0.02).items()
            if offset % 45 == 0
        },
    }
    ids = {
        name: 3 * index for index, name in enumerate([*series, "no facts", "n" * 51], 1)
    }
    rows = [
        (ids[name], FUTURES, offset, price)
        for name, prices in series.items()
        for offset, price in prices.items()
    ]
    for region, offset in product(LOCAL_REGIONS, range(150, 310)):
        rows.append(
            (ids["dominant"], region, offset, series["dominant"][offset] + rng.random())
        )
    for offset in range(40):
        rows += [(ids["constant"], 11, offset, 10.1)] * (offset % 3)
        rows += [(ids["lead"], 12, offset, 50)]
        rows += [(None, FUTURES, 0, 1), (ids["dominant"], None, 5, 9)]
    rows += [(UNKNOWN_ID, FUTURES, 400, 1), (ids["thin"], UNKNOWN_ID, 7, 190)]
    rows += [(ids["quartiles"], FUTURES, 45, price) for price in (None, 2.5, 2.5)]
    rng.shuffle(rows)

    def random_volume(key: int | None):
        return (
            None
            if key == ids["contrary"]
            else rng.choice([None, 0, -3, 0.5, 10, 250.25, 4000])
        )

    return ids, [
        (
            2 * index,
            key,
            region,
            day(offset),
            to_decimal(price),
            to_decimal(random_volume(key)),
            source,
        )
        for index, (key, region, offset, price) in enumerate(rows, 1)
        for source in rng.sample([None, "", " a ", "f" * 51], 1)
    ]


def _generate_raw_quotes(rng: random.Random) -> list[tuple]:
    names = [
        *(
            "Quartiles",
            " quartiles\t",
            f"{NO_BREAK_SPACE}LEAD{WIDE_SPACE}",
            "lead\r\n",
            "",
            " ",
        ),
        *(
            "CAFÉ",
            f"cafe{COMBINING_ACUTE}",
            'a,"b"',
            "in\r\nside",
            "cr\ronly",
            "back\\",
            "#hash",
        ),
        *("é" * 50, "x" * 51, EAR_OF_RICE * 50, None),
    ]
    dates = [
        *("2024-01-02", "2024-02-15 10:00:00-05:00", "2024-03-15", "2024-09-16T23:59"),
        *("2024-09-17", "2024-03-14x", "1500-03-01"),
        *("2024-02-30", "2024-1-2", "2024", " 2024-01-02", "NaT", None),
    ]
    numbers = [
        *(
            "1.005",
            "2.5",
            " +2.50 ",
            "25e-1",
            "-0.00001",
            ".5",
            "5.",
            "0.12345",
            "2.67499",
            "-7",
        ),
        *("99999999.994", "99999999.995", "9999999999999.995", "1e14", "1e999"),
        *("NaN", "inf", "1,5", "12d", "0x1p3", "1_0", "", None),
    ]
    sources = [
        "a",
        'quoted "b", c',
        "line\nbreak",
        " padded ",
        "",
        "f" * 50,
        "f" * 51,
        None,
    ]
    tickers = ["A", "a", "", None]
    quotes = [
        [
            rng.choice(options)
            for options in (dates, names, tickers, numbers, numbers, sources)
        ]
        for _ in range(700)
    ]
    quotes += [
        ["2024-05-02", "flood", "F", str(rng.randint(1, 9)), "1", "a"]
        for _ in range(400)
    ]
    quotes += [
        [str(day(offset)), name, name, price if price is None else str(price), "1", "a"]
        for name, prices in (SHORT_SERIES | {"constant": [0.1] * 30}).items()
        for offset, price in enumerate(prices)
    ]
    chain = [f"link {number}" for number in rng.sample(range(100), 60)]
    quotes += [
        [None, name, f"C{index + ticker_offset}", None, None, None]
        for (index, name), ticker_offset in product(enumerate(chain), (0, 1))
    ]
    rng.shuffle(quotes)
    snapshots = [date(2024, 11, 29), date(2024, 12, 6), date(2024, 12, 13)]
    rows = [
        (5 * seq, rng.choice(snapshots), *quote, None)
        for seq, quote in enumerate(quotes)
    ]
    return [*rows, (-1, date(2024, 12, 20), *[None] * 7)]


def _generate_staged_facts(rng: random.Random, ids: dict[str, int]) -> list[tuple]:
    numbers = [
        1.005,
        -1.005,
        2.5,
        0.0,
        99999999.994,
        99999999.995,
        1e13,
        math.nan,
        math.inf,
        None,
    ]
    options = (
        [
            ids["quartiles"],
            ids["quartiles"],
            ids["lead"],
            ids["no facts"],
            UNKNOWN_ID,
            None,
        ],
        [FUTURES, FUTURES, FUTURES, 11, UNKNOWN_ID, None],
        [day(1), day(45), day(46), day(-400), day(350), None],
        numbers,
        numbers,
        ["a", "", None, "f" * 50, "f" * 51],
    )
    rows = [(key, day(350), *map(rng.choice, options)) for key in range(600)]
    rows += [
        (key, day(351), ids["thin"], 11, day(3), key, 1, "a") for key in range(600, 900)
    ]
    return rows + rng.choices(rows, k=100)


def _generate_selections(names: list[str]) -> list[tuple]:
    name_lists = [
        [],
        names,
        ["lead", "lead", "LEAD", None, "contrary", "follower"],
        ["zero base"],
    ]
    name_lists += [
        ["dominant", "lead", "lead copy"],
        ["constant", "lead"],
        ["unpriced"],
    ]
    periods = [(None, None), (day(5), None), (day(10), day(200))]
    periods += [(day(5), day(5)), (day(9), day(1))]
    return [
        (key, selected, *period, [*selected, "thin"][0] if key % 4 else None)
        for key, (selected, period) in enumerate(product(name_lists, periods))
    ]


def _generate_daily_bars(rng: random.Random) -> list[tuple]:
    dates = [
        date(2022, 12, 19),
        date(2022, 12, 20),
        date(2024, 12, 20),
        date(2024, 12, 21),
    ]
    closes = [
        1.005,
        149.449997,
        -2.0,
        0.0,
        1e-7,
        1e9,
        0.1 + 0.2,
        math.nan,
        -math.inf,
        None,
    ]
    options = (
        "SRX",
        dates + [day(20 * step) for step in range(12)],
        closes,
        [None, 5, 2**62],
    )
    return [tuple(map(rng.choice, options)) for _ in range(200)] + [
        ("S", day(1), 3.0, 1)
    ] * 100


def _generate_bar_files() -> list[tuple]:
    texts = [
        "Date,Open,High,Low,Close,Volume\n2024-01-02,1,2,0.5,1.5,10\n2024-01-03,1,2\n",
        "Price,Close,Open\r\nTicker,S,S\r\nDate,,\r\n2024-01-04 00:00:00-05:00,NaN,1e1\r\n\r\n",
        "Date,Close\n2024-02-30,1\n2024-03-01,\n2024-03-01,2\n2024-03-01,2\n2024-03-04,2,3",
        "Date,Adj Close\n2024-01-02,1",
        "2024-01-02,Close",
        "<html>Too many requests</html>",
        "",
        None,
    ]
    return [(key, "SR"[key // 3 > 0], text) for key, text in enumerate(texts)]
