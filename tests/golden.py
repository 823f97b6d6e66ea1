"""A hand-worked case, made up for the tests, small enough to check every stage by hand.

With the default block width (264,943), users 1, 2 and 264943 are in block 0, users
264944 and 300000 in block 1, and user 2400000 in block 9 (whose next block is 0).
The second request line of user 1 replaces the first; item 10 is requested twice,
user 1 never rated item 99, and user 777 has no ratings.
"""

RATING_LINES = """1,10,4
1,20,3
1,30,5
1,40,1
2,10,5
2,20,3
2,30,4
264943,20,2
264943,50,3
264944,10,2
264944,30,5
300000,10,3
2400000,20,4
2400000,50,2
"""

REQUEST_LINES = """1,20
1,10,40,99,10
2400000,20
777,10
"""

PROFILE_LINES = {"1,10:4+40:1,20:3+30:5", "2400000,20:4,50:2"}

# (user, neighbor) -> (similarity, evidence)
EXHAUSTIVE = {
    (1, 2): (1 / 3, [("10", 5.0)]),
    (1, 264944): (1 / 5, [("10", 2.0)]),
    (2400000, 264943): (1 / 6, [("20", 2.0)]),
}
BLOCKED = {
    (1, 264944): (1 / 5, [("10", 2.0)]),
    (1, 300000): (1 / 2, [("10", 3.0)]),
    (2400000, 1): (1 / 2, [("20", 3.0)]),
    (2400000, 2): (1 / 2, [("20", 3.0)]),
    (2400000, 264943): (1 / 6, [("20", 2.0)]),
}
PREDICTIONS = {
    "exhaustive": {(1, "10"): 31 / 8, (2400000, "20"): 2.0},
    "blocked": {(1, "10"): 19 / 7, (2400000, "20"): 20 / 7},
}
METRICS = {
    "exhaustive": (3, 49 / 96, 2, 1),
    "blocked": (3, 15 / 28, 3, 0),
}


def write_inputs(folder) -> tuple[list[str], str]:
    """Ratings as two shard files and the request file; returns (rating paths, request path)."""
    lines = RATING_LINES.splitlines(keepends=True)
    paths = []
    for i, chunk in enumerate((lines[:7], lines[7:])):
        p = folder / f"ratings-{i}.txt"
        p.write_text("".join(chunk))
        paths.append(str(p))
    req = folder / "requests.txt"
    req.write_text(REQUEST_LINES)
    return paths, str(req)
