"""Helpers for reading and writing text files on the local filesystem."""


def write_text(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def write_pairs(path, pairs):
    return write_text(path, (f"{u},{v}" for u, v in pairs))


def data_files(folder):
    return sorted(path for path in folder.rglob("[!_.]*") if path.is_file())


def read_pairs(folder):
    lines = [
        line for path in data_files(folder) for line in path.read_text().splitlines()
    ]
    return sorted(tuple(map(int, line.split(","))) for line in lines)


def snapshot(folder):
    """Return the content and modification time of every file under ``folder``."""
    paths = (path for path in folder.rglob("*") if path.is_file())
    return {path: (path.read_bytes(), path.stat().st_mtime_ns) for path in paths}
