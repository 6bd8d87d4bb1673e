"""Input datasets for the query tests. All rows generated here are synthetic."""

import math
import random
from datetime import datetime, timedelta
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from edgemate.queries.inputs import parsed_lines_sql
from edgemate.sources.tables import SCHEMAS
from tests import brute_force as bf
from tests.frames import LARGEST_ID, SMALLEST_ID, group_by_first_column, collect_rows

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Synthetic, deliberately malformed lines, mapped to the expected rejection reason.
BAD_LINES = {
    "src,dst": "not_integer",
    "# exported on Monday": "no_comma",
    "1 2": "no_comma",
    "\u00a0": "no_comma",
    "1,": "not_integer",
    ",": "not_integer",
    "1.0,2.0": "not_integer",
    '"1","2"': "not_integer",
    "+-1,2": "not_integer",
    "1,\u00a02": "not_integer",
    "1,2\u0085": "not_integer",
    "\x011,2": "not_integer",
    "\u0661,2": "not_integer",
    "1,2L": "not_integer",
    "9223372036854775808,x": "not_integer",
    "9223372036854775808,1": "out_of_range",
    "1,-9223372036854775809": "out_of_range",
}
READABLE_LINES = {
    " 1 ,\t2 ": (1, 2),
    "2,1\r": (2, 1),
    "+3,-0": (3, 0),
    "\x0b4,5\x0c": (4, 5),
    f"{'0' * 40}6,7,café,,": (6, 7),
    "8,8": (8, 8),
    f"{LARGEST_ID},{SMALLEST_ID}": (LARGEST_ID, SMALLEST_ID),
}
BLANK_LINES = ["", " \t", "\r"]


class Dataset:
    """Queries a folder of Parquet tables with Spark or DuckDB and returns plain Python values."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)
        self.duckdb = duckdb.connect()
        for name in SCHEMAS:
            path = folder / f"{name}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            self.duckdb.sql(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")

    def run(self, query):
        return collect_rows(query(self.spark, self.folder))

    def sql(self, query):
        return self.duckdb.sql(query).fetchall()

    def graph(self, network):
        return bf.simple_edges(self.sql(f"SELECT src, dst FROM {network}_edges"))

    def saved(self, network):
        return bf.filter_valid_pairs(
            self.graph(network), self.sql(f"SELECT u, v FROM {network}_matching")
        )

    def file_pairs(self, lines):
        return bf.simple_edges(
            self.sql(f"SELECT src, dst FROM {parsed_lines_sql(lines)}")
        )

    def claims(self):
        return group_by_first_column(
            self.sql("SELECT candidate_id, u, v FROM candidate_matchings")
        )

    def small_graphs(self):
        edges_by_graph = group_by_first_column(
            self.sql("SELECT graph_id, src, dst FROM small_graphs")
        )
        return {
            key: graph
            for key, edges in edges_by_graph.items()
            if (graph := bf.simple_edges(edges))
        }


def write_table(folder, name, rows):
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / f"{name}.parquet")


def write_empty_tables(folder):
    for name in SCHEMAS:
        write_table(folder, name, [])


def write_awkward_tables(folder):
    """Write small tables with extreme ids, hubs, nulls, ties and every kind of invalid matching."""
    friends = (
        bf.random_graph(1, 60, 110, first_id=-30)
        | bf.path_graph(*range(100, 140))
        | bf.path_graph(SMALLEST_ID, LARGEST_ID, 2**53 + 1, 2**53, SMALLEST_ID + 1)
        | set(combinations(range(200, 205), 2))
    )
    follows = (
        bf.random_graph(2, 50, 60) | {(0, 1)} | {(n % 2, n) for n in range(2, 400)}
    )
    saved_pairs = sorted(bf.run_greedy_matcher(friends, seed=7))[::2]
    candidates = {
        -1: sorted(bf.run_greedy_matcher(friends, seed=1)),
        0: [(None, None)],
        1: [(100, 101), (101, 100)],
        2: [(100, 102)],
        3: [(100, 101), (101, 102), (103, 104)],
        4: [(999, 999)],
        5: [(101, 100)],
        6: [(103, 102)],
        SMALLEST_ID: [(200, 201), (202, 203)],
        LARGEST_ID: [(100, 101), (102, None)],
    }
    graphs = [bf.random_graph(n, 3 + n, 2 * n) for n in range(1, 24)] + [friends]
    edge_lines = [f"{v},{u}" for u, v in sorted(friends)] + [
        *READABLE_LINES,
        *BAD_LINES,
        *BLANK_LINES,
    ]
    edge_lines = ["\ufeff700,701", *edge_lines]
    file_names = ("edges.csv", "_edges.gz", ".a:b/[c]*")
    run_files = {
        ("iter_1", "part-0"): [
            "100,101",
            "101,100",
            "",
            "110,111",
            "111,112",
            "7,7",
            "5,999\r",
        ],
        ("iter_1", "_metadata"): ["120,121"],
        ("iter_2", "part-0"): [],
        ("iter_10", "part 0%"): ["130,131", "100,101"],
        ("iter_11", "part-0"): ["\ufeff134,135", "131,132", "13"],
        ("iter_11", ".part-1.tmp"): ["133,134"],
        ("_old*", "part-0"): ["138,139"],
        **{
            (name, "_SUCCESS"): []
            for name in ("iter_1", "iter_2", "iter_3", "iter_10", "_old*")
        },
    }
    rng = random.Random(3)
    lineitem = [tuple(rng.randrange(n) for n in (40, 90, 30, 3)) for _ in range(120)]
    lineitem += [(50, part, 7, 1) for part in range(100, 200)]
    lineitem += [
        (51, 300, 1, 1),
        (51, 300, 1, 2),
        (51, 301, 1, 2),
        (52, 302, None, None),
    ]
    lineitem += [
        (52, None, 77, 1),
        (53, SMALLEST_ID, LARGEST_ID, 1),
        (53, LARGEST_ID, -1, 2),
    ]
    prices = [
        0.1,
        0.2,
        7.5,
        7.5,
        30.0,
        100.0,
        1e-300,
        0.0,
        -3.0,
        math.nan,
        math.inf,
        None,
    ]
    balances = [
        0,
        0.125,
        500.125,
        500.14,
        -499.875,
        1e300,
        2e300,
        math.nan,
        -math.inf,
        None,
    ]
    segments = ["AUTOMOBILE", "BUILDING"] * 4 + ["automobile", "BUILDING ", None]

    tables = {
        "friend_edges": _make_dirty_rows(friends),
        "follow_edges": _make_dirty_rows(follows) + [(5, 0)] * 200,
        "friend_matching": _make_dirty_rows(saved_pairs)
        + [(100, 139), (200, 201), (201, 202)],
        "follow_matching": _make_dirty_rows(
            {(0, 1)} | bf.run_greedy_matcher(bf.open_edges(follows, [(0, 1)]))
        ),
        "candidate_matchings": [
            (key, *pair) for key, pairs in candidates.items() for pair in pairs
        ],
        "active_vertices": [
            (n,) for n in [*range(-20, 120), 5, None, SMALLEST_ID, LARGEST_ID]
        ],
        "edge_changes": _make_change_feed(
            sorted(friends)[::3] + saved_pairs[:12] + [(500, 501), (0, 502)]
        ),
        "small_graphs": [
            (key - 5, *row)
            for key, g in enumerate(graphs)
            for row in _make_dirty_rows(g)
        ]
        + [(99, 1, 1)],
        "graph_lines": [
            (file_names[n % 3], n // 3 + 1, line) for n, line in enumerate(edge_lines)
        ],
        "island_lines": [
            (f"part-{n % 2}", n // 2 + 1, line)
            for n, line in enumerate(edge_lines[::-1])
        ],
        "matching_lines": [
            ("part-0", n + 1, line)
            for n, line in enumerate(
                [*(f"{v} , {u}" for u, v in saved_pairs), "", "u,v", "100,139"]
            )
        ],
        "round_lines": [
            (*path_parts, line_number, line)
            for path_parts, lines in run_files.items()
            for line_number, line in (list(enumerate(lines, start=1)) or [(0, None)])
        ],
        "lineitem": [(*line, rng.choice(prices)) for line in lineitem],
        "orders": [(key, rng.choice([None, *range(12)])) for key in range(3, 54)],
        "customer": [
            (
                key,
                rng.choice([None, 1, 1, 2, -3]),
                rng.choice(balances),
                rng.choice(segments),
            )
            for key in (SMALLEST_ID, *range(200), LARGEST_ID)
        ],
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)


def _make_dirty_rows(pairs):
    rows = sorted(pairs)
    reversed_duplicates = [(v, u) for u, v in rows[::4]]
    return [
        *rows,
        *reversed_duplicates,
        (999, 999),
        (1, None),
        (None, 998),
        (None, None),
    ]


def _make_change_feed(edges):
    """Generate change events around midnight, some of which arrive weeks late.

    Uses few distinct timestamps and ids so that ties are common.
    """
    rng = random.Random(4)
    midnight = datetime(2025, 3, 9)
    event_times = [
        midnight + timedelta(seconds=seconds) for seconds in (-1, 0, 0, 9000, 86400)
    ]
    rows = [
        (
            rng.randrange(40),
            rng.choice([None, *event_times]),
            midnight + timedelta(hours=3 * arrival_index),
            rng.choice(["add", "remove"] * 4 + ["ADD", "", None]),
            *rng.sample(rng.choice([*edges, (3, 3), (3, None)]), 2),
        )
        for arrival_index in range(300)
    ]
    tied_rows = [
        (7, midnight, midnight + timedelta(days=day, seconds=1), operation, 600, 601)
        for day, operation in ((0, "remove"), (36, "add"))
    ]
    return rows + rows[::10] + tied_rows
