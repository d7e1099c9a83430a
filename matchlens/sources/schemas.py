"""Explicit schemas of the stored tables, as Spark DDL strings.

Every read names its schema, so a file with an unexpected layout yields nulls
instead of silently changing types, and the JSON readers never infer a schema
by scanning data. ``DataFrameReader.schema`` and ``from_json`` both take these
strings directly.
"""

from __future__ import annotations

PROVENANCE = (
    "ARRAY<STRUCT<name: STRING, code: STRING, version: STRING, "
    "start: TIMESTAMP, `end`: TIMESTAMP, elapsed_ms: BIGINT>>"
)

PLAYER = (
    "STRUCT<account_id: BIGINT, player_slot: INT, hero_id: INT, "
    "item_0: INT, item_1: INT, item_2: INT, item_3: INT, item_4: INT, item_5: INT, "
    "kills: INT, deaths: INT, assists: INT, leaver_status: INT, last_hits: INT, "
    "denies: INT, gold: INT, gold_spent: INT, gold_per_min: INT, xp_per_min: INT, "
    "hero_damage: INT, tower_damage: INT, hero_healing: INT, level: INT>"
)

DRAFT = "ARRAY<STRUCT<is_pick: BOOLEAN, hero_id: INT, team: INT, `order`: INT>>"

_MATCH_FIELDS = (
    "match_id BIGINT, match_seq_num BIGINT, start_time BIGINT, duration INT, "
    "first_blood_time INT, radiant_win BOOLEAN, lobby_type INT, leagueid INT, "
    "game_mode INT, human_players INT, radiant_name STRING, dire_name STRING, "
    "radiant_score INT, dire_score INT, tower_status_radiant INT, "
    "tower_status_dire INT, barracks_status_radiant INT, barracks_status_dire INT, "
    "positive_votes INT, negative_votes INT, "
    f"players ARRAY<{PLAYER}>, picks_bans {DRAFT}"
)

# A stored end-of-game match document.
MATCH_RESULTS = _MATCH_FIELDS + f", provenance {PROVENANCE}"

# A match object of a landed API page: a stored match without provenance.
PAGE_MATCH = _MATCH_FIELDS

HEROES = "hero_id INT, name STRING"

GAME_VERSIONS = "version STRING, released_at TIMESTAMP"

ITEM_CATALOG = (
    "item_id INT, name STRING, cost INT, secret_shop INT, side_shop INT, recipe INT"
)

INFO = (
    "STRUCT<match_id: BIGINT, game_winner: INT, leagueid: INT, game_mode: INT, "
    "end_time: BIGINT, radiant_team_id: BIGINT, radiant_team_tag: STRING, "
    "dire_team_id: BIGINT, dire_team_tag: STRING, "
    "picks_bans: ARRAY<STRUCT<team: INT, hero_id: INT, is_pick: BOOLEAN>>, "
    "player_info: ARRAY<STRUCT<steamid: BIGINT, hero_name: STRING, game_team: INT, "
    "is_fake_client: BOOLEAN, player_name: STRING>>>"
)

CHAT = "ARRAY<STRUCT<sender: STRING, message: STRING>>"

LIFESTATE = "ARRAY<STRUCT<tick: INT, type: STRING, object: STRING>>"

COMBAT_EVENT_FIELDS = (
    "time DOUBLE, type STRING, attacker STRING, target STRING, inflictor STRING, "
    "healer STRING, killer STRING, user STRING, item STRING, ability_type STRING, "
    "damage INT, health INT, before_hp INT, after_hp INT, level INT, change INT, "
    "xp INT, slot INT"
)

COMBAT_EVENT_COLUMNS = [f.split()[0] for f in COMBAT_EVENT_FIELDS.split(", ")]

COMBAT_EVENTS = "segment STRING, match_id BIGINT, event_idx BIGINT, " + COMBAT_EVENT_FIELDS

# Stored replays without their combat log (the log lives in combat_events).
REPLAYS = (
    f"segment STRING, match_id BIGINT, info {INFO}, chat {CHAT}, "
    f"lifestate {LIFESTATE}, provenance {PROVENANCE}"
)

RAW_COMBAT = (
    "segment STRING, match_id BIGINT, event_idx BIGINT, timestamp DOUBLE, "
    "raw_type STRING, attacker_name STRING, attacker_illusion BOOLEAN, "
    "target_name STRING, target_illusion BOOLEAN, inflictor_name STRING, value INT, "
    "value_name STRING, health INT, ability_level INT, toggle_on BOOLEAN, "
    "toggle_off BOOLEAN"
)

REPLAY_HEADERS = "segment STRING, match_id BIGINT, header_json STRING"

# Header JSON of a decoded replay: the info fields sit under game_info.dota.
HEADER_JSON = f"game_info STRUCT<dota: {INFO}>"

RAW_CHAT = "segment STRING, match_id BIGINT, msg_idx BIGINT, param1 STRING, param2 STRING"

ENTITY_UPDATES = (
    "segment STRING, match_id BIGINT, seq BIGINT, tick INT, entity_index INT, "
    "object STRING, op STRING, life_state INT"
)

REPLAY_LOCATORS = "match_id BIGINT, cluster INT, replay_salt BIGINT"

MATCH_PAGES = "file_name STRING, landed_at TIMESTAMP, body STRING"

TABLE_SCHEMAS = {
    "match_results": MATCH_RESULTS,
    "heroes": HEROES,
    "game_versions": GAME_VERSIONS,
    "item_catalog": ITEM_CATALOG,
    "replays": REPLAYS,
    "combat_events": COMBAT_EVENTS,
    "raw_combat": RAW_COMBAT,
    "replay_headers": REPLAY_HEADERS,
    "raw_chat": RAW_CHAT,
    "entity_updates": ENTITY_UPDATES,
    "replay_locators": REPLAY_LOCATORS,
    "match_pages": MATCH_PAGES,
}
