"""Small edge-case tables for the tests. All data is synthetic, including the malformed lines."""

import random

from tests.support import timestamp_at, make_line_rows

_random = random.Random(7)
_LARGE_ID_OFFSET = 2**32

TEXTS = [
    "a b",
    "a  b",
    " a",
    "a  ",
    "",
    "   ",
    None,
    "a\tb",
    "A a a",
    '(x,1) ,) ( "q" back\\slash',
    "no\N{NO-BREAK SPACE}break \N{NO-BREAK SPACE}",
    "\N{LATIN SMALL LETTER E WITH ACUTE} e\N{COMBINING ACUTE ACCENT}",
    "\N{GRINNING FACE} \N{FULLWIDTH TILDE} \N{LINE SEPARATOR}",
    "\N{BYTE ORDER MARK}marked",
    "a b",
]

DOCUMENTS = [
    "a\r\nb\rc\nd",
    "a\n",
    "\n",
    "\r\n\r\n",
    "a\n\r",
    "",
    None,
    " ",
    "x\N{LINE SEPARATOR}y\x0bz\n\n",
    "a\n",
]

RATING_LINES = [
    "196\t100\t4",
    "+7\t007\t.5\tignored\t",
    "7\t7\t4.\t",
    "7\t7\t3.1E-01",
    "-3\t100\t-1",
    f"{2**63 - 1}\t1\t10",
    f"{2**63}\t1\t1",
    "1\t2",
    "1\t2\t\t",
    "1\t2\t\tx",
    "\t\t",
    " 1\t2\t3",
    "1.0\t2\t3",
    "\N{ARABIC-INDIC DIGIT ONE}\t2\t3",
    *(
        f"1\t2\t{text}"
        for text in (
            "3,5",
            "NaN",
            "Infinity",
            "1e999",
            "3d",
            "0x1p2",
            ".",
            "3 ",
            '"3"',
            "3\x85",
        )
    ),
    "user\tmovie\trating",
    "",
    None,
]

TITLE_LINES = ["1|First|x", "001|Second", "2||x", '3| "Padded ', "100|Same", "5|Same||"]
BAD_TITLE_LINES = ["1|", "x|Bad", "6", "|", "", None]

CATEGORIES = [
    "news",
    "News",
    "news ",
    "?",
    "",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
]


def make_page_line(
    url="u", category="news", first="0.5", last="1", label="1", quote='"'
):
    """Build a tab-separated page line with random filler numerics. ``label=None`` omits the label field."""
    random_numerics = [
        _random.choice(["?", "0", f"{_random.gauss(0, 2):.2f}"]) for _ in range(19)
    ]
    fields = [
        url,
        "7",
        '{""cut off',
        category,
        first,
        "0.1",
        *random_numerics,
        last,
        label,
    ]
    return "\t".join(f"{quote}{field}{quote}" for field in fields if field is not None)


def _make_page_files(categories, labelled):
    def label_or_none(value="1"):
        return value if labelled else None

    valid_lines = [
        make_page_line(
            f"u{n % 50}",
            _random.choice(categories),
            f"{_random.random() + n % 2 / 4:.1f}",
            label=label_or_none(n % 2),
        )
        for n in range(200)
    ]
    invalid_numerics = [
        "n/a",
        "NaN",
        "1e999",
        "",
        " 1",
        "??",
        "?1",
        "1e",
        "e1",
        "--1",
        "1.2.3",
        ".",
        "+",
        "1d",
        "0x1p2",
    ]
    edge_case_lines = [
        *(
            make_page_line(first=text, label=label_or_none())
            for text in ("+1.", ".5", "3.1E-01", "007", "1e-999")
        ),
        make_page_line(quote="", label=label_or_none()),
        make_page_line(url='in"ner', first='1"2', label=label_or_none()) + "\t\t",
        make_page_line(first="-0", last="?", label=label_or_none("0")),
        *(
            make_page_line(category="only bad", first=text, label=label_or_none())
            for text in invalid_numerics
        ),
        make_page_line(last="-1e999", label=label_or_none()),
        make_page_line(last="", label=label_or_none()),
        make_page_line(url="tab\tinside", label=label_or_none()),
        make_page_line(label=label_or_none()) + '\t""',
        *(make_page_line(label=text) for text in ("2", "1.0", " 1", "")),
        "short\tline",
        "\t",
        "",
        None,
    ]
    return make_line_rows(
        [valid_lines[0], *valid_lines],
        [None, *edge_case_lines, valid_lines[0]],
        ["header only"],
    )


FEED = [
    (timestamp_at(1), "h1", timestamp_at(0), "a b a"),
    (timestamp_at(5.999999), "h1", timestamp_at(0), "a b a"),
    (timestamp_at(6), "h2", timestamp_at(0), "a b a"),
    (timestamp_at(12), None, timestamp_at(0), "twice"),
    (timestamp_at(12), None, timestamp_at(0), "twice"),
    (timestamp_at(13), "h1", None, "undated"),
    (timestamp_at(14), "h1", None, "undated"),
    (timestamp_at(19), "h1", timestamp_at(19), None),
    (timestamp_at(25), "h1", timestamp_at(19), ""),
    (timestamp_at(31), "h3", timestamp_at(61), "ahead by the limit"),
    (timestamp_at(31), "h3", timestamp_at(331), "far ahead"),
    (timestamp_at(32), "h3", timestamp_at(2), "late by the limit"),
    (timestamp_at(32.000001), "h3", timestamp_at(2), "too late"),
    *(
        (timestamp_at(33 + 4 * n), "h4", timestamp_at(30 + 4 * n), text)
        for n, text in enumerate(TEXTS)
    ),
    (timestamp_at(86_400), "h1", timestamp_at(0), "a b a"),
    (timestamp_at(86_500), "h1", timestamp_at(86_500), "   "),
]

RATINGS = [
    *[(1, 1, 4.0, timestamp_at(0))] * 40,
    (1, 1, 2.0, timestamp_at(43_199.999999)),
    (1 + _LARGE_ID_OFFSET, 1, 1.0, timestamp_at(43_200)),
    (1 + _LARGE_ID_OFFSET, 1 + _LARGE_ID_OFFSET, 10.0, None),
    (196, 100, -1.0, timestamp_at(-864_000)),
    *(
        (2, movie_id, None, timestamp_at(0))
        for movie_id in [*range(1, 15), 100, 1 + _LARGE_ID_OFFSET]
    ),
    *(
        (196, movie_id, movie_id / 2, timestamp_at(movie_id * 40_000))
        for movie_id in range(1, 10)
    ),
    (3, 1, float("nan"), timestamp_at(0)),
    (3, 2, float("inf"), timestamp_at(0)),
    (None, 1, 3.0, timestamp_at(0)),
    (3, None, 3.0, timestamp_at(0)),
    (50, 1, 3.0, timestamp_at(9_000_000)),
    (50, 77, 3.0, timestamp_at(0)),
    (51, 77, 3.0, timestamp_at(0)),
    (1, 77, 3.0, timestamp_at(0)),
]


def _random_vector():
    return [_random.randint(-4, 4) / 4 for _ in range(8)]


_SHARED, _ZERO = _random_vector(), [0.0] * 8

TABLES = {
    "text_lines": make_line_rows(TEXTS, [None, "  "], [""]),
    "documents": list(enumerate(DOCUMENTS)),
    "rating_lines": make_line_rows(RATING_LINES, RATING_LINES[:3]),
    "title_lines": make_line_rows(TITLE_LINES, BAD_TITLE_LINES),
    "labelled_page_lines": _make_page_files(CATEGORIES, labelled=True),
    "unlabelled_page_lines": _make_page_files(
        ["news", "?", "", "art", "NEWS"], labelled=False
    ),
    "feed_lines": [(100 - n, *row) for n, row in enumerate(FEED)],
    "ratings": RATINGS,
    "user_factors": [
        (1, _SHARED),
        (2, _SHARED),
        (3, _ZERO),
        (196, _random_vector()),
        (1 + _LARGE_ID_OFFSET, _random_vector()),
        (-9, _random_vector()),
    ],
    "movie_factors": [
        *(
            (movie_id, _SHARED if movie_id % 3 == 0 else _random_vector())
            for movie_id in range(1, 15)
        ),
        (100, _random_vector()),
        (1 + _LARGE_ID_OFFSET, _ZERO),
    ],
}
