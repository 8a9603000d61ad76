"""The model's feature encoding of crash conditions.

The codes are data: each table maps exact text values to a code, with a
default for everything else (NULL included). All of them compile into one
projection, so cleaning a table is a single pass with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.functions.parsing import read_number

# Three-way codes: output column -> (input column, {exact text: code}, code for anything else).
# A working traffic device scores +1 while a road defect scores +1; NULL
# counts as faulty and as defective. Kept as is, since models were fitted on it.
CODE_TABLES = {
    "device_faulty": ("device_condition", {"FUNCTIONING PROPERLY": 1, "UNKNOWN": 0}, -1),
    "road_defect_int": ("road_defect", {"NO DEFECTS": -1, "UNKNOWN": 0}, 1),
}

# One-hot flags: output column -> (input column, exact texts that set the flag).
FLAG_TABLES = {
    "roadway_dry": ("roadway_surface_cond", ("DRY",)),
    "roadway_wet": ("roadway_surface_cond", ("WET",)),
    "roadway_ice": ("roadway_surface_cond", ("ICE",)),
    "roadway_snow_slush": ("roadway_surface_cond", ("SNOW OR SLUSH",)),
    "daylight": ("lighting_condition", ("DAYLIGHT",)),
    "dusk": ("lighting_condition", ("DUSK",)),
    "dawn": ("lighting_condition", ("DAWN",)),
    "dark_with_light": ("lighting_condition", ("DARKNESS, LIGHTED ROAD",)),
    "dark_no_light": ("lighting_condition", ("DARKNESS",)),
    # Unknown weather counts as clear.
    "weather_clear": ("weather_condition", ("CLEAR", "UNKNOWN")),
}

# The five raw condition fields the encoding reads.
CONDITION_COLUMNS = ["device_condition", "road_defect", "roadway_surface_cond", "lighting_condition", "weather_condition"]


def code(name: str, source: Column | None = None) -> Column:
    """A three-way code from CODE_TABLES, as int; matches are exact and case-sensitive."""
    column, mapping, default = CODE_TABLES[name]
    c = F.col(column) if source is None else source
    expr = None
    for value, result in mapping.items():
        expr = (F.when(c == F.lit(value), F.lit(result)) if expr is None
                else expr.when(c == F.lit(value), F.lit(result)))
    return expr.otherwise(F.lit(default)).cast("int").alias(name)


def flag(name: str, source: Column | None = None) -> Column:
    """A 0/1 flag from FLAG_TABLES, as int; NULL or any other text gives 0."""
    column, values = FLAG_TABLES[name]
    c = F.col(column) if source is None else source
    return F.coalesce(c.isin(*values), F.lit(False)).cast("int").alias(name)


def injury_label(c) -> Column:
    """1 when the injury count, read as a number and truncated toward zero, is above 0; else 0."""
    x = read_number(c)
    return F.coalesce(x >= F.lit(1.0), F.lit(False)).cast("int")


def speed_bucket(c) -> Column:
    """The posted speed limit read as a number, over 10, rounded down (bigint); NULL if unreadable."""
    return F.floor(read_number(c) / F.lit(10.0)).try_cast("bigint")


def condition_features(source_columns: dict[str, Column] | None = None) -> dict[str, Column]:
    """The 12 condition features (all but the speed bucket), by name, in model order.

    ``source_columns`` may map a raw field name to another column, so live
    messages (which lack some fields) share the same encoding.
    """
    src = source_columns or {}
    out = {}
    for name in CODE_TABLES:
        out[name] = code(name, src.get(CODE_TABLES[name][0]))
    for name in FLAG_TABLES:
        out[name] = flag(name, src.get(FLAG_TABLES[name][0]))
    return out
