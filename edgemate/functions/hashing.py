"""SQL expressions for deterministic pseudorandom values.

Every value is a hash of a seed and vertex ids, so results are stable across task retries,
partitioning and row order. There are two hash families:

* *portable* hashes use the MD5 of a short string and are reproducible in any SQL engine;
* *fast* hashes use ``xxhash64``. With its other arguments fixed, ``xxhash64`` is a bijection of
  its last 64-bit argument, so there are no ties and a plain hash aggregate can select the minimum.

The expressions are SQL strings, which are cheap to add to a query plan inside a loop.
"""

DEFAULT_SEED = 42


def fast_draw(seed: int, step: int | str, *columns: str) -> str:
    """Return a seeded hash that never collides for rows differing only in the last column.

    Seed and step are hashed as strings. Spark inlines numeric literals in generated code but
    passes strings by reference, so every iteration can reuse the same compiled code. ``step`` is
    a number or a column name.
    """
    return f"xxhash64(concat('{int(seed)}:', string({step})), {', '.join(columns)})"


def fast_edge_priority(seed: int = DEFAULT_SEED) -> str:
    """Return an edge priority that is unique among edges incident to the same vertex."""
    return f"xxhash64({fast_draw(seed, 0, 'u')} ^ {fast_draw(seed, 0, 'v')})"


def fast_coin(seed: int, round_number: int | str, vertex: str) -> str:
    """Return an unbiased random bit per vertex and round."""
    return f"int({fast_draw(seed, round_number, f'bigint({vertex})')} & 1)"


def portable_edge_priority(seed: int | str = DEFAULT_SEED) -> str:
    """Return the first 60 bits of ``md5(seed:e:u:v)``. ``seed`` is a number or a column name."""
    digest = _md5(seed, "'e'", "u", "v")
    return f"bigint(conv(substr({digest}, 1, 15), 16, 10))"


def portable_path_prefix(seed: int, iteration: int) -> str:
    """Return the prefix ``seed:p:iteration:a:m:n:``, shared by paths that differ only in ``b``."""
    return f"concat('{int(seed)}:p:{int(iteration)}:', a, ':', m, ':', n, ':')"


def portable_path_priority(prefix: str) -> str:
    """Return the first 15 hex digits of ``md5(prefix || b)``, which sort in numeric order."""
    return f"substr(md5(concat({prefix}, b)), 1, 15)"


def portable_coin(seed: int, round_number: int | str, vertex: str) -> str:
    """Return an unbiased bit per vertex and round: the 60th bit of ``md5(seed:b:round:id)``."""
    digest = _md5(seed, "'b'", round_number, vertex)
    return f"int(contains('13579bdf', substr({digest}, 15, 1)))"


def _md5(*parts: int | str) -> str:
    return f"md5(concat_ws(':', {', '.join(f'string({part})' for part in parts)}))"
