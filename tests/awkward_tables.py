"""Small test tables made up mostly of edge-case values and colliding keys.

All data is synthetic, including the deliberately corrupted text.
"""

import math
import random
from datetime import datetime, timedelta

HOT_TITLE = "The Crowded Harbor"
TITLES = [
    *(
        None,
        "",
        "  ",
        "\t",
        "!!!",
        "2",
        "Up",
        "UP ",
        "up!",
        "Untitled",
        " untitled",
        "#1",
        "null",
    ),
    *(
        "Amélie",
        "Amélie",
        "Amelie",
        "AMLIE",
        "İstanbul Nights",
        "istanbul nights",
        "Kelvin",
        "ﬁn ２",
    ),
    *("千と千尋", "千と千尋 2", "Ночь 2", "ΟΔΟΣ", "οδός", "🎬", "한강"),
    *(
        'Say "Hi"',
        "Say 'Hi'",
        "Say \\\\'Hi'",
        "Say \\\\\\'Hi'",
        "Say \\'Hi'",
        "One,\nTwo",
        "One, Two",
        "One\r\nTwo",
    ),
    *(
        "Spider - Man",
        "Spider Man",
        "Spiderman",
        "Spidermen",
        "Spidermon 1",
        "Spiderma",
        "Spiderm",
        "Psiderman",
    ),
    *(
        "The Crowded Harbour",
        "Crowded Harbor, The",
        "The Crowded Harbours",
        "A very long title " * 20,
    ),
]
DATES = [
    *(
        None,
        "",
        "TBA",
        "99",
        "１９９９",
        "0000-00-00",
        "0001",
        "28121999",
        "c. 1998",
        "12/28/1999",
    ),
    *("1999", "2000", "2000.0", "2001-01-02", "2001", "2002", "2003", "2005-06-07"),
]
AMOUNTS = [
    *(
        None,
        "",
        "0",
        "-5",
        "1e7",
        " 12",
        ".5",
        "5.",
        "1,200",
        "2000\n",
        "１２３４",
        "999",
        "999.99",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "9" * 20,
        "9" * 400,
        "9223372036854774784",
    ),
    *(
        "1000",
        "1000.9",
        "001000",
        "25000",
        "1000000",
        "5000000",
        "5000000.5",
        "90000000000",
    )
    * 6,
]
RATINGS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "-1",
        ".5",
        "4.",
        "4e0",
        "\t3",
        "3\n",
        "3.5/5",
        "5.0001",
        "8,2",
        "1,2,3",
        "9" * 400,
    ),
    *("0", "5", "5.000", "3,5", " 4.5 ", "1,234", "2", "2.0", "003", "4.25") * 2,
]
GENRES = [
    *(
        None,
        "",
        "|",
        " , ",
        "Drama",
        "drama",
        "Drama|Comedy",
        "Comedy|Drama|Drama",
        "Drama-Comedy",
        "unknown",
        "all",
    ),
    *(
        "\tDrama | War",
        "Science Fiction",
        "Fiction|Post-War",
        "Musical",
        "Kids (6+)|Épopée",
        "xKids (6+)y",
    ),
    *("War_|Music2", "~|Music~!", "Ａ|\U0001d538"),
]
NUMBERS = [
    None,
    "",
    "NaN",
    "Infinity",
    "1e999",
    "N/A",
    "3,5",
    "$900",
    "\t3",
    "3d",
    "-1",
    "-0",
    "0",
    "+5",
    " 3 ",
    "3.",
]
RUNTIMES = [None, "", "0", "97", "97.0", "97 min", "097", " 97", "120"]
WORDS = "sea ship storm night keeper light rope gull tide salt mast".split()
FILE_NAMES = [
    *(
        "TMDB.csv",
        "letterboxd.csv",
        "old/tmdb_letterboxd.csv",
        "movies.csv",
        "a/movie.csv",
        "z/movie list.csv",
    ),
    *(
        "Million.csv",
        "b/millions.csv",
        "lb.csv",
        "album.csv",
        "movies/x.csv",
        "a.csv",
        "zz.csv",
        "X.CSV",
        "notes.txt",
    ),
]
HEADERS = [
    *(
        "title,genres,budget,revenue,release_date,rating",
        "Name,YEAR,Score,Budget,Revenue",
        "film,rating",
        ",score",
    ),
    *(
        "original_title,name,date,year,revenue,rating",
        'Title,title,"a,""b""",RATING,date',
        "x, title,budget",
        "flag",
    ),
]
EDGE_CASE_FILES = [
    *(
        "",
        "﻿",
        "\n\r\n",
        "title",
        "﻿\r\n\r\ntitle,rating\r\n",
        '""\n""\n,\n',
        "a,b\r1,2\r",
        'a,b\n1,"2',
    ),
    *(
        '"title,rating\nUp,4\n',
        '"title"x,rating\nUp,4\n',
        'title,rating\n"Up" ,4\nUp,3\n',
        'a\n"x"\r',
    ),
    "a,b,c,d,e,f\n2147483647,2147483648,9223372036854775808,2020-02-29,2021-02-29,TRUE\n-2147483648,+1,1,,,false\n",
    "a,b,c,d\n0000-01-01,0001-01-01,1582-10-10,1.e5\n",
]


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    pick = rng.choice

    def random_title_and_date():
        return (
            (HOT_TITLE, "2001") if rng.random() < 1 / 3 else (pick(TITLES), pick(DATES))
        )

    def random_genres_and_amounts():
        return pick(GENRES), pick(AMOUNTS), pick(AMOUNTS)

    def random_synopsis():
        return pick(
            [
                None,
                "",
                "霧",
                " ".join(rng.sample(WORDS, rng.randint(4, 10))).title() + ".",
            ]
        )

    def random_timestamp():
        return datetime(2024, 3, 1) + timedelta(
            days=rng.randrange(30), hours=pick([0, 0, 2, 23])
        )

    def random_event_times():
        received_at = random_timestamp()
        lag = pick(
            [
                timedelta(0),
                timedelta(hours=24),
                timedelta(hours=24, microseconds=1),
                timedelta(days=30),
            ]
        )
        return pick([None, received_at - lag, received_at - lag]), received_at

    def add_duplicates(rows):
        rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        return rows

    catalog, ratings, changes = [], [], []
    for _ in range(500):
        title, date = random_title_and_date()
        film_id = pick([7, rng.randrange(-5, 400), rng.randrange(400, 4000)])
        original_title = pick([title, title, pick(TITLES)])
        catalog.append(
            (
                film_id,
                title,
                original_title,
                *random_genres_and_amounts(),
                date,
                None,
                pick(RUNTIMES),
                random_synopsis(),
            )
        )
    for entry_id in range(1500):
        ratings.append(
            (
                entry_id,
                *random_title_and_date(),
                pick(RATINGS),
                pick(RUNTIMES),
                random_synopsis(),
                *random_event_times(),
            )
        )
    for change_id in range(300):
        title, date = random_title_and_date()
        op = pick(["upsert"] * 8 + ["delete"] * 3 + [None, "", "UPSERT"])
        film_id = pick([7, pick(catalog)[0], rng.randrange(60)])
        changes.append(
            (
                change_id,
                film_id,
                op,
                title,
                *random_genres_and_amounts(),
                date,
                *random_event_times(),
            )
        )

    published = [
        (
            random_title_and_date()[0],
            pick([pick(GENRES), (pick(GENRES) or "").replace("|", ", ")]),
            pick([pick(NUMBERS), str(rng.randrange(42) / 8), "3.0"]),
            pick([pick(NUMBERS), "2.370E8", str(rng.randrange(5000))]),
            pick([pick(NUMBERS), "1000", "4096.5", str(rng.randrange(10**9))]),
        )
        for _ in range(700)
    ]
    labels = [
        (
            label_id,
            pick([pick(catalog)[0], -99]),
            pick([3, rng.randrange(1600)]),
            pick([True, False, None]),
        )
        for label_id in range(200)
    ]
    selections = [
        None,
        [],
        [None],
        [""],
        ["Drama", None, "Drama", "Comedy"],
        ["Fiction"],
        ["War", "Music"],
        ["drama"],
    ]
    selections += [
        ["Kids (6+)"],
        [" (6+)"],
        [", "],
        ["|"],
        ["Science Fiction", "Science"],
    ]
    selections += [["Drama, Comedy"], ["Épopée"]]
    ranges = [
        (None, None),
        (None, None),
        (math.nan, 3.0),
        (3.0, math.nan),
        (3.0, 3.0),
        (4.0, 1.0),
        (0.0, 5.0),
    ]
    filters = [
        (
            filter_id,
            *pick(ranges),
            selection,
            pick(["revenue", "budget", "letterboxd_rating", "x"]),
            pick([True, False]),
        )
        for filter_id, selection in enumerate(selections * 2)
    ]
    return {
        "film_catalog": add_duplicates(catalog),
        "film_ratings": add_duplicates(ratings),
        "catalog_changes": add_duplicates(changes),
        "published_films": add_duplicates(published),
        "input_files": [
            (file_id, *file, random_timestamp())
            for file_id, file in enumerate(_generate_input_files(rng))
        ],
        "match_labels": labels,
        "report_filters": filters,
    }


def _generate_input_files(rng):
    for folder_id in range(150):
        for path in rng.sample(FILE_NAMES, rng.randint(1, 4)):
            yield folder_id, path, (
                rng.choice(EDGE_CASE_FILES)
                if rng.random() < 0.2
                else _generate_csv_text(rng)
            )


def _generate_csv_text(rng):
    values_by_column = {
        "rating": RATINGS,
        "score": RATINGS,
        "budget": AMOUNTS,
        "revenue": AMOUNTS,
        "genres": GENRES,
    }
    values_by_column |= dict.fromkeys(
        ("release_date", "year", "date"), rng.sample(DATES, 2)
    )
    titles = rng.sample(TITLES, 4)
    header = rng.choice(HEADERS)

    def random_field(name):
        value = rng.choice(values_by_column.get(name.lower(), titles)) or ""
        should_quote = rng.random() < 0.2 or any(char in value for char in ",\r\n")
        return '"' + value.replace('"', '""') + '"' if should_quote else value

    lines = [header]
    for _ in range(rng.randrange(12)):
        names = header.split(",")
        lines.append(
            ",".join(
                map(
                    random_field,
                    rng.choice([names] * 6 + [names[:-1], names + ["extra"], []]),
                )
            )
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "﻿"]) + line_ending.join(lines) + rng.choice(["", line_ending])
    )
