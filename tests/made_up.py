"""Small test tables covering edge cases. All names, titles and values are synthetic.

Marker values are multiples of 1/8, so sums and distance ties are exact in floating point.
"""

import math
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from cellreel.sources.tables import MARKERS, SCHEMAS

NO_BREAK_SPACE = "\xa0"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
# In UTF-16 the first of these sorts after the second; by code point it sorts before.
LIGATURE = "\N{LATIN SMALL LIGATURE FF}"
FILM = "\N{FILM FRAMES}"
NEW_YEAR_2024 = 1_704_067_200

MOVIE_HEADER = "movie_id,title,genres"
RATING_HEADER = "user_id,movie_id,rating,ts"
EXPERIMENT_HEADER = "sample_id,c02,c03,c04,c05,c06,c07,researchers"
MEASUREMENT_HEADER = ",".join(["sample_id", "fsc_a", "ssc_a", *MARKERS])

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_CENTERS = [(0.5, 0.5, 0.5), (3, 3, 0.5), (0.5, 3, 3), (4, 0.5, 2)]


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Append rows to the named Parquet tables in ``data_dir``, in up to three files per table."""
    for name, rows in tables.items():
        columns = (column.split() for column in SCHEMAS[name].split(", "))
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        for part in [rows[start::3] for start in range(3) if rows[start::3]] or [[]]:
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in part], schema
            )
            pq.write_table(
                table, data_dir / f"{name}.parquet" / f"{uuid4().hex}.parquet"
            )
    return str(data_dir)


def write_csv_files(output_dir: Path, **files: Sequence[str]) -> str:
    """Write each list of lines as ``<name>.csv``."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (output_dir / f"{name}.csv").write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
    return str(output_dir)


def make_line_rows(**files: Sequence[str]) -> list[tuple]:
    """Build (file name, line number, line) rows for a table of raw CSV lines."""
    return [
        (f"{name}.csv", line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def from_epoch_seconds(seconds: int) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime.fromtimestamp(seconds, UTC)


def make_cell(
    sample_id, ly6c=0.0, cd11b=0.0, sca1=0.0, fsc_a=7, ssc_a=7, **other_markers
) -> tuple:
    """Build a measurements row with valid defaults."""
    values = {"ly6c": ly6c, "cd11b": cd11b, "sca1": sca1, **other_markers}
    return (sample_id, fsc_a, ssc_a, *(values.get(marker, 0.0) for marker in MARKERS))


def csv_line(row: tuple) -> str:
    """Format a row as an unquoted CSV line, with empty fields for nulls."""
    return ",".join("" if value is None else str(value) for value in row)


def make_experiment(sample_id, researchers) -> tuple:
    """Build an experiments row."""
    return (sample_id, *["note"] * 6, researchers)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all eleven tables, with data skewed toward one movie, user, sample and cell."""
    rng = Random(7)
    initial_centroids = [
        (1, 0.25, 0.5, 0.75),
        (2, 0.75, 0.25, 0.5),
        (3, 0.5, 0.75, 0.25),
        (7, -9, -9, -9),
    ]
    known_centroids = [(10 * i - 15, *center) for i, center in enumerate(_CENTERS * 2)][
        :5
    ]
    return {
        "movies": _make_movies(),
        "ratings": _make_ratings(rng),
        "experiments": _make_experiments(),
        "measurements": _make_measurements(rng),
        "movie_lines": _make_movie_lines(),
        "rating_lines": _make_rating_lines(rng),
        "experiment_lines": _make_experiment_lines(),
        "measurement_lines": _make_measurement_lines(rng),
        "start_centroids": initial_centroids,
        "known_centroids": [*known_centroids, (2**40, 20, 20, 20)],
        "trial_starts": [
            *[(1, *row) for row in initial_centroids[:1]],
            *[(5, *row) for row in initial_centroids[:3]],
            *[(6, *row) for row in initial_centroids[1:]],
            *[(9, *row) for row in initial_centroids[:3]],
        ],
    }


def _make_movies() -> list[tuple]:
    genres = ["Drama", "Drama|Comedy", "Comedy| Heist|Drama", "Heist|Fable", "Fable"]
    return [
        *[
            (str(n), f"Film {n % 9} ({1975 + 3 * n})", genres[n % 5])
            for n in range(1, 15)
        ],
        (
            "01",
            "Padded (1999)" + NO_BREAK_SPACE,
            f"Drama|\tDrama{IDEOGRAPHIC_SPACE}|drama",
        ),
        ("15", None, "Drama||"),
        ("16", None, ""),
        ("17", "No genres (2001)", None),
        ("18", f"{FILM} (1990) again", f"{LIGATURE}|{FILM}"),
        ("19", LIGATURE, f'{FILM}|It\'s "odd"'),
        ("", "Empty id (0007)", "Fable"),
        ("unrated", "Film 1 (1978)", "Drama|Unseen"),
        ("twin", "Film 1 (1978)", "Comedy"),
    ]


def _make_ratings(rng: Random) -> list[tuple]:
    movie_ids = [movie[0] for movie in _make_movies() if movie[0] != "unrated"] + [
        "404",
        " 1",
        None,
    ]
    user_ids = [*map(str, range(1, 25)), "", None]
    values = [n / 2 for n in range(1, 11)] * 3 + [
        math.nan,
        math.inf,
        None,
        -1.0,
        0.0,
        10.0,
    ]
    rows = [
        (
            "1" if rng.random() < 0.33 else rng.choice(user_ids),
            "1" if rng.random() < 0.33 else rng.choice(movie_ids),
            rng.choice(values),
            from_epoch_seconds(
                NEW_YEAR_2024 + rng.randrange(-700, 200) * 86_400 + rng.choice([-1, 0])
            ),
        )
        for _ in range(500)
    ]
    timestamp_ties = [
        ("2", "3", value, from_epoch_seconds(NEW_YEAR_2024 + 10**8))
        for value in (2.0, 4.0)
    ]
    return [
        *rows,
        *rows[:20],
        *timestamp_ties * 15,
        ("3", "2", 3.0, None),
        ("4", "2", 3.0, from_epoch_seconds(-1)),
    ]


def _make_experiments() -> list[tuple]:
    rows = [
        ("hot", "Ann; Bo"),
        ("hot", "Ann; Bo"),
        (f" s1{NO_BREAK_SPACE}", "Bo;Bo;;Cy"),
        ("s2", "Di;ann"),
        ("s2", "Ed"),
        ("S2", "Zo\xe9;Zoe\N{COMBINING ACUTE ACCENT}"),
        ("s3", None),
        ("s4", ""),
        ("", f"{LIGATURE};{FILM}"),
        (None, "Ann;Di"),
        ("unmeasured", "Flo;Ed"),
        ("single", "Solo"),
        *[(f"chain{n}", f"Link {n};Link {n + 1}") for n in range(40)],
    ]
    return [make_experiment(*row) for row in rows]


def _make_random_cells(rng: Random, n: int) -> list[tuple]:
    sample_ids = ["hot"] * 5 + [
        "s1",
        "s1\t",
        "s2",
        "S2",
        "s3",
        "s4",
        "",
        "unknown",
        None,
    ]
    scatter_values = [500, 1500, 1501, 90_000] * 6 + [1, 150_000, 0, 150_001, -5]
    return [
        make_cell(
            rng.choice(sample_ids),
            *(center + rng.randint(-8, 8) / 8 for center in rng.choice(_CENTERS)),
            *rng.choices(scatter_values, k=2),
            **{
                name: rng.randint(-8, 8 + 9 * i) / 8
                for i, name in enumerate(MARKERS[:3])
            },
        )
        for _ in range(n)
    ]


def _make_measurements(rng: Random) -> list[tuple]:
    return [
        *_make_random_cells(rng, 300),
        # Duplicate one distant cell so its cluster's outlier cutoff falls among the tied rows.
        *[make_cell(sample_id, 3, 3, -1.5) for sample_id in ("hot", "hot", "s2", None)]
        * 30,
        *[
            make_cell("s1", invalid)
            for invalid in (None, math.nan, math.nan, math.inf, -math.inf)
        ],
        *[make_cell("s2", c17=invalid) for invalid in (None, math.nan, math.inf)],
        *[
            make_cell("s3", fsc_a=None, ssc_a=0),
            make_cell("s3", fsc_a=0, ssc_a=2**63 - 1),
        ],
        *[
            make_cell("never valid", fsc_a=-(2**63)),
            make_cell("single", 19, 19, 19, c04=None),
        ],
    ]


def _make_movie_lines() -> list[tuple]:
    return make_line_rows(
        movies_2=[
            MOVIE_HEADER,
            "2,Second edition (1981),Heist",
            "5,Film 5 (1990),Drama",
            "",
        ],
        movies_10=[
            MOVIE_HEADER,
            "1,Film 1 (1978),Drama|Comedy| Drama",
            '2,"Film, The (1981)",Drama',
            f'{NO_BREAK_SPACE}" 3 ","A ""quoted"" film"," Drama|"\t',
            '4,"' + 'long, ""very""' * 3000 + '",Drama',
            "01, padded title ,",
            '6,"",drama',
            *["7,Film 1 (1978),Drama"] * 7,
            MOVIE_HEADER,
            f" {MOVIE_HEADER}",
            ",No id,Fable",
            "16,,",
            '8,"unclosed,Drama',
            '9,stray"quote,Drama',
            '10,"after"wards,Drama',
            '11, "space first",Drama',
            "12,too short",
            "13,too,long,Drama",
            "new,Unrated (2020),Unseen",
        ],
    )


def _make_rating_lines(rng: Random) -> list[tuple]:
    movie_ids = ["1"] * 8 + [*map(str, range(2, 20)), "01", " 2\t", "", "404"]
    lines = [
        f"{rng.randrange(30)},{rng.choice(movie_ids)},{rng.randint(1, 10) / 2},"
        f"{NEW_YEAR_2024 + rng.randrange(-300, 300) * 86_400}"
        for _ in range(300)
    ]
    raw_ratings = [
        "4",
        ".5",
        "5.",
        "+3.0",
        "45e-1",
        f"{IDEOGRAPHIC_SPACE}2 ",
        "",
        "NaN",
        "inf",
        "four",
        ".",
    ]
    raw_ratings += [
        "1e999",
        "4d",
        "0x1p2",
        "\N{ARABIC-INDIC DIGIT FOUR}",
        "4 5",
        "\x014",
    ]
    raw_timestamps = [
        "",
        "0",
        "-1",
        "+5",
        "4102444800",
        "4102444801",
        "1e3",
        "12.0",
        "9" * 30,
    ]
    timestamp_edge_cases = [f"91,{n},3,{text}" for n, text in enumerate(raw_timestamps)]
    correction = f"2,3,1.5,{NEW_YEAR_2024 + 10**8}"
    return make_line_rows(
        ratings_a=[
            RATING_HEADER,
            *lines[:200],
            *(f"90,2,{text},5" for text in raw_ratings),
        ],
        ratings_b=[RATING_HEADER, *lines[150:], *timestamp_edge_cases],
        ratings_c=[
            RATING_HEADER,
            correction,
            "",
            " ",
            "1,1,4",
            "1,1,4,5,6",
            "1;1;4;5",
            ",1,4,5",
        ],
        ratings_d=[RATING_HEADER],
    )


def _make_experiment_lines() -> list[tuple]:
    return make_line_rows(
        experiments=[
            EXPERIMENT_HEADER,
            "hot,,,,,,,Ann",
            ' s1 ,"a, b",,,,,,"Cy;Lee, ""Jo"";;Cy"',
            "s3,,,,,,,Di",
            "s3,,,,,,,Di;Bo",
            "unknown,,,,,,,",
            f",,,,,,,{FILM};{LIGATURE}",
            's2,stray",,,,,,Nobody',
            "s2,,,,,,Nobody",
            EXPERIMENT_HEADER,
            "",
        ]
    )


def _make_measurement_lines(rng: Random) -> list[tuple]:
    lines = list(map(csv_line, _make_random_cells(rng, 300)))
    marker_edge_cases = [
        csv_line(make_cell("s1", text))
        for text in ("", "NaN", "inf", "ovf", " 1.5 ", "2.5e-01")
    ]
    malformed_lines = [
        csv_line(make_cell("s1", fsc_a=text))
        for text in ("12.5", "1e4", "", "9" * 19, "7.0")
    ]
    duplicates = [csv_line(make_cell("hot", 3, 3, -1.5, f"+7{NO_BREAK_SPACE}"))] * 60
    return make_line_rows(
        shard_2=[
            MEASUREMENT_HEADER,
            *lines[:100],
            *marker_edge_cases,
            MEASUREMENT_HEADER,
            *duplicates,
        ],
        shard_10=[
            MEASUREMENT_HEADER,
            *lines[100:200],
            csv_line(make_cell("single", 19, 19, 19)),
        ],
        shard_3=[MEASUREMENT_HEADER, *lines[200:250], *malformed_lines],
        shard_4=[MEASUREMENT_HEADER.upper(), *lines[250:], "", f"{lines[0]},1"],
        shard_5=[MEASUREMENT_HEADER],
    )
