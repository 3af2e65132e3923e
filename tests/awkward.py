"""Generate small test tables full of edge cases. All data, including the corrupted JSON, is synthetic.

Values are drawn from short lists so that ties, duplicates and boundary values are common. The data is skewed:
one player appears in nearly every match, some matches have dozens of players, and one row has dozens of versions.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from matchmill.functions.game import LANES
from matchmill.session import BROADCAST_BYTES, HOT_KEY_ROWS
from matchmill.sources import tables
from matchmill.sources.layout import Table
from tests import building

# Force large-scale code paths on small data by disabling broadcasts and lowering the hot key threshold.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS: "3",
}

HOT_KEY_PLAYER = "busy"
# The last two sort differently by code point than in UTF-16.
PLAYERS = [
    HOT_KEY_PLAYER,
    *(f"p-{number}" for number in range(24)),
    "P-1",
    "p-1 ",
    "a-ranked-b",
    "～",
    "\U0001f600",
]
CHAMPIONS = [
    "Ash",
    "ash",
    "Birch",
    "Cedar",
    "Elm",
    "Fir",
    "Oak",
    "",
    "～",
    "\U0001f600",
    None,
]
NAMES = ["Ann", "ann", "Ann ", "a_b", "a", "é", "é", "", None]
LADDERS = [
    ("top", "RANKED_SOLO_5x5"),
    ("second", "RANKED_SOLO_5x5"),
    ("top", "RANKED_FLEX"),
]
# Report cutoffs, plus the US and European daylight saving transitions.
TIMESTAMPS = [
    datetime(2024, 1, 22),
    datetime(2024, 3, 1),
    datetime(2024, 3, 3, 2, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 25),
    datetime(2024, 3, 31, 1),
    datetime(2024, 3, 31, 12),
    datetime(2024, 4, 1),
]
EDGE_CASE_VERSIONS = [
    "3.9.1",
    "3.10",
    "03.010.x",
    "3.12.",
    "10.0",
    "3",
    "3.9b",
    " 3.9",
    "3.9\n",
    "3.1234567890",
    "",
    None,
]
INVALID_PAYLOADS = [
    None,
    "",
    "  ",
    "{}",
    "[]",
    "null",
    "7",
    '"text"',
    "Bad gateway",
    '{"status": {"code": 429}}',
]
INVALID_FIELD_VALUES = [None, "n/a", "5", 1.5, 2**63, True, 3, [], {}, ["x"]]


class _RandomDataGenerator(Random):
    def one_in(self, n: int) -> bool:
        return self.randrange(n) == 0

    def time(self) -> datetime:
        jitter = timedelta(milliseconds=self.choice([0, 0, 0, 0, -1, 1]))
        return (
            self.choice(TIMESTAMPS)
            + timedelta(minutes=30 * self.randint(-4, 6))
            + jitter
        )

    def damaged(self, document: object) -> str | None:
        """Serialize the document to JSON, occasionally corrupting the payload or removing or replacing one value."""
        text = json.dumps(
            document, indent=self.choice([None, 2]), ensure_ascii=self.one_in(2)
        )
        if self.one_in(12):
            return self.choice(
                [
                    *INVALID_PAYLOADS,
                    text[:-1],
                    f"{text} x",
                    f"{text},{text}",
                    f"[{text}]",
                ]
            )
        if self.one_in(6):
            document = node = json.loads(text)
            while node:
                key = self.choice(
                    list(node) if isinstance(node, dict) else range(len(node))
                )
                if isinstance(node[key], (dict, list)) and not self.one_in(5):
                    node = node[key]
                    continue
                node[key] = self.choice(INVALID_FIELD_VALUES)
                if self.one_in(4):
                    del node[key]
                return json.dumps(document)
        return text


def _generate_player_stats(rng: _RandomDataGenerator) -> dict:
    counters = {
        name: rng.randint(0, 4)
        for name in ("kills", "assits", "cs", "gold", "damage_dealt", "vision_score")
    }
    return counters | {
        "deaths": rng.choice([0, 1, 2, 2, 3, 3, 4, 40]),
        "kda": rng.choice([None, 0.0, 2.5]),
    }


def _generate_match_rows(rng: _RandomDataGenerator, match_id: str) -> list[dict]:
    num_players = rng.choice([10] * 10 + [1, 2, 3, 9, 11, 24, len(PLAYERS)])
    player_pool = (
        PLAYERS[1:]
        if num_players > 10 or rng.one_in(2)
        else rng.choice([PLAYERS[1:11], PLAYERS[11:21]])
    )
    participants = rng.sample(
        [HOT_KEY_PLAYER, *rng.sample(player_pool, num_players - 1)], num_players
    )
    num_winners = rng.choice([0, num_players]) if rng.one_in(12) else num_players // 2
    start = rng.time()
    match_fields = {
        "game_start_time": start,
        "retrieve_time": rng.choice(
            [start + timedelta(hours=rng.choice([1, 48, 72, 73])), rng.time()]
        ),
        "duration_min": rng.choice(
            [0.0, 0.008, 0.125, 4.99, 5.0, 10.0, 30.0, 30.0, 30.0, 35.0, 60.0, 200.5]
        ),
        "surrender": rng.one_in(4),
    }
    rows = building.make_match_rows(
        match_id, participants[:num_winners], participants[num_winners:], **match_fields
    )
    for row in rows:
        row |= _generate_player_stats(rng) | {
            "champion": rng.choice(CHAMPIONS),
            "summoner_name": rng.choice(NAMES),
        }
        if rng.one_in(30):
            row["lane"] = rng.choice([None, "", " ", "Invalid", "top", *LANES])
    return rows


def _generate_reloaded_row(rng: _RandomDataGenerator, row: dict, hours: int) -> dict:
    changes = [
        {},
        {"lane": ""},
        {"lane": "JUNGLE"},
        {"champion": None},
        {"game_start_time": rng.time()},
    ]
    reload_time = row["retrieve_time"] + timedelta(hours=hours)
    return (
        row
        | rng.choice([*changes, _generate_player_stats(rng)])
        | {"retrieve_time": reload_time}
    )


def _generate_raw_matches(rng: _RandomDataGenerator) -> list[dict]:
    originals = [
        row for number in range(110) for row in _generate_match_rows(rng, f"M{number}")
    ]
    reloads = [
        _generate_reloaded_row(rng, row, hours)
        for row in originals[1:]
        for hours in (1, 24, 500)
        if rng.one_in(15)
    ]
    hot_key_reloads = [
        _generate_reloaded_row(rng, originals[0], hours) for hours in range(1, 60)
    ]
    return [
        *originals,
        *reloads,
        *hot_key_reloads,
        *rng.choices(originals + reloads, k=80),
    ]


def _runs(rng: _RandomDataGenerator) -> list[dict]:
    runs = []
    for run_id in range(40):
        (league, queue), run_time = rng.choice(LADDERS), (
            rng.time() if run_id % 8 != 7 else runs[-1]["run_time"]
        )
        bounds = {
            name: rng.time() if rng.one_in(4) else None
            for name in ("start_time", "end_time")
        }
        runs.append(
            {"run_id": run_id, "leauge": league, "queue": queue, "run_time": run_time}
            | bounds
        )
    return runs


def _generate_raw_players(rng: _RandomDataGenerator, runs: list[dict]) -> list[dict]:
    rows = {}
    for run in runs[:28]:
        for player in rng.sample([*PLAYERS, "idle"], 14):
            wins = rng.randint(0, 3)
            losses = rng.randint(0, 3)
            rows[player, run["run_time"]] = building.make_player_row(
                f"id {player}",
                run["run_time"],
                summonerpuuid=HOT_KEY_PLAYER if rng.one_in(5) else player,
                summonername=rng.choice(NAMES),
                leauge=run["leauge"],
                queue=run["queue"],
                leaguepoints=rng.randint(0, 5),
                wins=wins,
                losses=losses,
                totalgames=wins + losses,
                winrate=wins / (wins + losses) if wins + losses else None,
            )
    return [*rows.values(), *rng.choices(list(rows.values()), k=80)]


def _generate_account_tables(
    rng: _RandomDataGenerator, runs: list[dict]
) -> dict[Table, list[dict]]:
    """Generate ladder documents, cached player blobs and lookups. The first two members' blob names collide."""
    members = [
        ("a_b", "c"),
        ("a", "b_c"),
        *((f"{rng.choice(NAMES)}{key % 9}", str(key)) for key in range(30)),
    ]

    def make_response(document: str) -> dict:
        return {
            "http_status": rng.choice([200] * 6 + [404, 429]),
            "payload": rng.damaged(json.loads(document)),
        }

    def make_account_response() -> dict:
        return make_response(
            building.make_account_json(rng.choice(PLAYERS), rng.randint(1, 99))
        )

    def make_ladder_response() -> dict:
        entries = rng.choices(members, k=rng.randint(0, 6))
        return make_response(
            building.make_ladder_json(
                *entries, wins=rng.randint(0, 2), losses=rng.randint(0, 1)
            )
        )

    def make_lookup() -> dict:
        lookup_by, key = rng.choice(list(zip(("name", "id"), rng.choice(members))))
        return {
            "lookup_by": lookup_by,
            "lookup_key": key,
            "fetched_at": rng.choice(TIMESTAMPS[:2]),
        } | make_account_response()

    run_ids = [run["run_id"] for run in runs[20:]] + [999]
    blob_names = sorted(
        {f"players/{name}_{key}.json" for name, key in rng.sample(members, 12)}
    )
    return {
        tables.LADDER_DOCS: [
            {"doc_id": doc_id, "run_id": rng.choice(run_ids)} | make_ladder_response()
            for doc_id in range(60)
        ],
        tables.SUMMONER_LOOKUPS: [
            {"lookup_id": lookup_id} | make_lookup() for lookup_id in range(70)
        ],
        tables.PLAYER_BLOBS: [
            building.make_blob(name, make_account_response()["payload"], rng.time())
            for name in blob_names
        ],
    }


def _generate_history_blobs(rng: _RandomDataGenerator, runs: list[dict]) -> list[dict]:
    blob_names = set()
    for run in runs:
        window = (
            run["start_time"] or run["run_time"] - timedelta(days=1),
            run["end_time"] or run["run_time"],
        )
        for player in rng.sample([*PLAYERS, ""], 15):
            name = building.make_history_blob_name(
                player, *window, rng.choice(["ranked"] * 9 + ["normal"])
            )
            blob_names.add(name + rng.choice([""] * 20 + [".tmp", "\n"]))
    match_ids = [*(f"M{number}" for number in range(80, 200)), "m100", "M100 ", ""]
    histories = {
        name: rng.choices(match_ids, k=rng.randint(0, 3)) for name in sorted(blob_names)
    }
    return [
        building.make_blob(name, rng.damaged(history), rng.time())
        for name, history in histories.items()
    ]


def _generate_history_pages(rng: _RandomDataGenerator) -> list[dict]:
    def make_page(page_id: int) -> dict:
        page_size = rng.choice([100] * 8 + [0, 3, 99, 101, None])
        return {
            "page_id": page_id,
            "puuid": rng.choice(PLAYERS[:8]),
            "match_type": rng.choice(["ranked", "normal"]),
            "start_time": TIMESTAMPS[0],
            "end_time": TIMESTAMPS[3] + timedelta(milliseconds=rng.randint(0, 1)),
            "page_start": rng.choice([0, 0, 100, 100, 200, 300, 50, -100]),
            "fetched_at": rng.choice(TIMESTAMPS[-2:]),
            "http_status": rng.choice([200] * 5 + [503]),
            "match_ids": (
                None
                if page_size is None
                else rng.choices(["M1", "M2", "M3", None], k=page_size)
            ),
        }

    return [make_page(page_id) for page_id in range(220)]


def _generate_match_blobs(rng: _RandomDataGenerator) -> list[dict]:
    def make_random_participant(puuid: str) -> dict:
        challenges = rng.choice(
            [
                None,
                {},
                {"kda": 2, "goldPerMinute": 0.5},
                {"kda": None, "new:field": [1]},
            ]
        )
        extra_fields = rng.choice(
            [
                {},
                {"challenges": challenges},
                {"Kills": "x", "perks": {"deep": 1}, "odds": 1e30},
            ]
        )
        lane = rng.choice([*LANES, "", None])
        return building.make_participant(
            puuid, teamPosition=lane, summonerName=rng.choice(NAMES), **extra_fields
        )

    def make_random_blob(match_id: str) -> dict:
        puuids = rng.choices(PLAYERS, k=rng.choice([0, 1, 2, 3, 3, 4]))
        document = building.make_match_document(
            match_id, [make_random_participant(puuid) for puuid in puuids], rng.time()
        )
        name = rng.choice(
            [f"matches/{match_id}.json"] * 15
            + [f"matches/{match_id}x.json", f"{match_id}.tmp"]
        )
        return building.make_blob(name, rng.damaged(document), rng.time())

    return [
        *(make_random_blob(f"M{number}") for number in range(60, 180)),
        make_random_blob(""),
    ]


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    """Generate rows for all source tables."""
    rng = _RandomDataGenerator(seed)
    runs = _runs(rng)
    return _generate_account_tables(rng, runs) | {
        tables.INGEST_RUNS: runs,
        tables.RAW_MATCHES: _generate_raw_matches(rng),
        tables.RAW_PLAYERS: _generate_raw_players(rng, runs),
        tables.HISTORY_BLOBS: _generate_history_blobs(rng, runs),
        tables.HISTORY_PAGES: _generate_history_pages(rng),
        tables.MATCH_BLOBS: _generate_match_blobs(rng),
        tables.MATCH_VERSIONS: [
            {"match_id": f"M{n}", "game_version": rng.choice(EDGE_CASE_VERSIONS)}
            for n in range(5, 120)
        ],
    }
