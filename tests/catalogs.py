"""Small test catalogs. All titles and people are fictional, and the malformed data is intentional."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_REAL = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_TITLE_COLUMNS = {
    "tconst": _TEXT,
    "title_type": _TEXT,
    "primary_title": _TEXT,
    "original_title": _TEXT,
    "is_adult": _INT,
    "start_year": _TEXT,
    "end_year": _TEXT,
    "runtime_minutes": _TEXT,
    "average_rating": _REAL,
    "num_votes": _LONG,
}
SCHEMAS = {
    "movies": {**_TITLE_COLUMNS, "src_pos": _LONG},
    "genres": {"genre_id": _LONG, "genre_name": _TEXT},
    "professions": {"profession_id": _LONG, "profession": _TEXT},
    "person_names": {
        "nconst": _TEXT,
        "primary_name": _TEXT,
        "birth_year": _TEXT,
        "death_year": _TEXT,
    },
    "movie_genres": {"tconst": _TEXT, "genre_id": _LONG},
    "name_professions": {"nconst": _TEXT, "profession_id": _LONG},
    "movie_principals": {
        "principal_id": _LONG,
        "tconst": _TEXT,
        "ordering": _INT,
        "nconst": _TEXT,
        "job": _TEXT,
        "characters": _TEXT,
        "profession_id": _LONG,
    },
    "movie_updates": {
        "update_id": _LONG,
        "changed_at": _TIME,
        "received_at": _TIME,
        **_TITLE_COLUMNS,
    },
    "movie_csv_lines": {"file_name": _TEXT, "line_no": _LONG, "line_text": _TEXT},
    "lineitem": {
        "l_orderkey": _LONG,
        "l_partkey": _LONG,
        "l_quantity": _REAL,
        "l_discount": _REAL,
    },
    "orders": {"o_orderkey": _LONG, "o_custkey": _LONG},
    "customer": {"c_custkey": _LONG, "c_nationkey": _INT},
    "nation": {"n_nationkey": _INT, "n_name": _TEXT},
    "part": {"p_partkey": _LONG, "p_brand": _TEXT},
}

# Small enough to compute expected results by hand. Headers are camelCase and two files use their short names.
TINY_CSV_EXPORTS = {
    "movies.csv": "tconst,titleType,primaryTitle,originalTitle,isAdult,startYear,endYear,runtimeMinutes,"
    r"""averageRating,numVotes
m3,movie,"Salt, Sea",Sél,0,2000,\N,100,8.0,2000000000
m1,movie,Echo,Echo,1,2000,\N,103,9.0,2000000000
m2,tvSeries,Echo,NA,0,2002,2004,\N,6.0,30
m4,short,1984,1984,0,\N,\N,10,7.0,5
""",
    "genres.csv": "genreId,genreName\n0,Drama\n1,Comedy\n2,Unused\n",
    "movie_genres.csv": "tconst,genreId\nm3,0\nm1,0\nm1,1\nm2,1\n",
    "names.csv": r"""nconst,primaryName,birthYear,deathYear
p1,Sam Roe,1950,\N
p2,Sam Roe,1960,2010
p3,Kit Poe,\N,\N
""",
    "professions.csv": "professionId,profession\r\n0,actor\r\n1,writer\r\n2,director\r\n",
    "principals.csv": r"""principalId,tconst,ordering,nconst,job,characters,professionId
1,m3,1,p1,\N,"[""A"",""B""]",0
2,m3,2,p1,story,\N,2
3,m1,1,p1,\N,\N,0
4,m1,2,p2,\N,\N,0
5,m2,1,p3,\N,\N,
""",
    "name_professions.csv": "nconst,professionId\np1,0\np1,1\np2,0\n",
}

NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)


def write_files(directory: Path, contents: dict[str, str]) -> str:
    directory.mkdir(exist_ok=True)
    for name, text in contents.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def write_table(path: Path, table: str, rows: list) -> None:
    """Write rows to Parquet. Rows are dicts or tuples of the leading columns; omitted columns are null."""
    columns = SCHEMAS[table]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def write_exports(directory: Path, **rows: list) -> str:
    """Write a complete input directory and return its path. Unspecified tables are empty."""
    directory.mkdir(exist_ok=True)
    for table in SCHEMAS:
        write_table(directory / f"{table}.parquet", table, rows.get(table, []))
    return str(directory)


def title(
    tconst: str,
    position: int,
    year: str | None = "2000",
    rating: float | None = 5.0,
    **fields,
) -> dict:
    return {
        "tconst": tconst,
        "src_pos": position,
        "start_year": year,
        "average_rating": rating,
        **fields,
    }


def make_update(
    update_id: int,
    tconst: str | None,
    hour: float,
    received_hour: float | None = None,
    **fields,
) -> dict:
    changed_at, received_at = (
        NEW_YEAR + timedelta(hours=hours) for hours in (hour, received_hour or hour)
    )
    return {
        "update_id": update_id,
        "tconst": tconst,
        "changed_at": changed_at,
        "received_at": received_at,
        **fields,
    }


def crews_as_exports(crews: dict[str, list[str]]) -> dict[str, list]:
    """Build title, person and credit rows from a mapping of title ID to crew member IDs."""
    credits = [(tconst, nconst) for tconst, crew in crews.items() for nconst in crew]
    return {
        "movies": [
            title(tconst, index, rating=1 + index % 9)
            for index, tconst in enumerate(crews)
        ],
        "person_names": sorted({(nconst,) for _, nconst in credits}),
        "movie_principals": [
            (index, tconst, 1, nconst) for index, (tconst, nconst) in enumerate(credits)
        ],
    }


_TEXTS = [
    "Echo",
    "echo",
    " Echo ",
    "É",
    "E\u0301",
    "\uffee",
    "😀",
    "NA",
    "NULL",
    "\\N",
    "0042",
    'a "b", c\\',
    "",
    None,
]
_LONG_TEXTS = ["😀" * 255, "x" * 256, "two\nlines", "two\r\nlines"]
_MISSING = ["\\N", "NULL", "", None]
_YEARS = ["1979", "1980", " 1999 ", "1999.9", "+2014", "2015", "2020"]
_MINUTES = ["95", "95.75", "0", "-7", "-0.5", "120", "2147483647"]
_UNPARSEABLE_NUMBERS = [
    "19??",
    "1e3",
    "1999.",
    ".5",
    "1999\n",
    "\t1999",
    " \\N",
    "2147483648",
    "9" * 40,
    "١٩٩٩",
]
_RATINGS = [1.0, 6.3, 6.4, 7.1, 8.2, 10.0, float("nan"), None]
_VOTES = [0, -3, 99, 100, 100, 250, 2**31 - 1, 2**31, None]


def make_edge_case_rows(seed: int) -> dict[str, list]:
    """Generate tables with many nulls, duplicates, ties, orphaned foreign keys and unparseable values."""
    rng = random.Random(seed)
    choice = rng.choice
    tconsts = [f"t{number}" for number in range(40)] + [
        "T1",
        "t1 ",
        "\\N",
        "😀",
        "\uffee",
        "t" * 256,
    ]
    nconsts = [f"p{number}" for number in range(14)] + ["P1", "NULL", "p" * 256]
    tconst_pool = [*tconsts, "new1", "new2", "new3", "nowhere", "", None]
    nconst_pool = [*nconsts, *["p0"] * 6, "nobody", "", None]
    id_pool = [*range(7), 99, None]

    def random_text() -> str | None:
        return choice(_TEXTS * 4 + _LONG_TEXTS)

    def random_number(valid_values: list[str]) -> str | None:
        return choice(valid_values * 16 + _MISSING * 4 + _UNPARSEABLE_NUMBERS)

    def random_title_fields() -> tuple:
        title_type = choice(["film", "film", "Film", "", None])
        is_adult = choice([0, 0, 1, -2, None])
        numbers = random_number(_YEARS), random_number(_YEARS), random_number(_MINUTES)
        return (
            title_type,
            random_text(),
            random_text(),
            is_adult,
            *numbers,
            choice(_RATINGS),
            choice(_VOTES),
        )

    def with_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    payloads = [random_title_fields() for _ in range(4)]
    timestamps = [
        NEW_YEAR + timedelta(days=days, microseconds=offset)
        for days in (0, 31, 120)
        for offset in (-1, 0, 1)
    ]
    delays = [
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=200),
    ]
    updates = []
    for update_id in range(90):
        changed_at = choice(timestamps)
        updates.append(
            (
                update_id,
                changed_at,
                changed_at + choice(delays),
                choice(tconst_pool[-14:]),
                *choice(payloads),
            )
        )
    updates.append((90, NEW_YEAR + timedelta(days=200), NEW_YEAR, None, *payloads[0]))

    lookup_rows = list(
        enumerate(
            ["Drama", "Drama", "drama", "A, B", "😀", "", None, "Unused", "g" * 256]
        )
    )
    credits = [
        (
            key,
            choice(tconst_pool),
            choice([1, 1, 2, None]),
            choice(nconst_pool),
            random_text(),
            random_text(),
            choice(id_pool),
        )
        for key in range(600)
    ]
    positions = [-(2**62), -1, 0, 2**62, *rng.sample(range(1, 2**18), len(tconsts) - 4)]
    rng.shuffle(positions)
    return {
        "movies": [
            (tconst, *random_title_fields(), position)
            for tconst, position in zip(tconsts, positions)
        ],
        "genres": lookup_rows,
        "professions": lookup_rows[:-1],
        "person_names": [
            (nconst, random_text(), random_number(_YEARS), random_number(_YEARS))
            for nconst in nconsts
        ],
        "movie_genres": with_duplicates(
            [(choice(tconst_pool), choice([*id_pool, 8])) for _ in range(150)]
        ),
        "name_professions": with_duplicates(
            [(choice(nconst_pool), choice(id_pool)) for _ in range(50)]
        ),
        "movie_principals": with_duplicates(credits),
        "movie_updates": with_duplicates(updates),
        "movie_csv_lines": _make_edge_case_lines(),
        "lineitem": [
            (choice(range(5)), choice(id_pool), choice(_RATINGS), choice(_RATINGS))
            for _ in range(120)
        ],
        "orders": [(0, 0), (1, 1), (2, 2), (3, None)],
        "customer": [(0, 0), (1, 1), (2, None)],
        "nation": [(0, "North"), (1, "")],
        "part": lookup_rows,
    }


def _make_edge_case_lines() -> list[tuple]:
    files = {
        "a.csv": [
            "tconst,primary_title,is_adult,start_year,average_rating,num_votes",
            'n1,"Salt, ""Sea""",True, 1999.9 ,7.5,12.9',
            "n1,again,0,2000,-0.5,9223372036854775808",
            "t1,known,False,NULL,NaN,",
            ',"",2,\\N,1e1,"1,204"',
            "n2,back\\slash,maybe,2000,7,5",
            "n2,second chance,0.5,2000, 7 ,5",
            f"n3,{'x' * 256},0,2000,7,5",
            "n4,NULL,true,2000,7,5",
            "n5,late,0,4300000000,7,5",
            'n6,in"side,0,2000,7,5',
            'n6,"after" ,0,2000,7,5',
            'n6,"open,0,2000,7,5',
            "n6,short",
            "n6,long,0,2000,7,5,",
            " ",
            "",
            None,
            ",,,,,",
        ],
        "B.csv": ['extra,"num_votes",tconst,Is_Adult', "x,3,n1,1", '"",4,"n7",junk'],
        "broken_header.csv": ['tconst,"title', "n8,x"],
        "empty_header.csv": ["", "n9"],
        "header_only.csv": ["tconst"],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return [*rows, ("no_header.csv", 2, "n10,x")]
