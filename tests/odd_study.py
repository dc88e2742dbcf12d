"""A small study of dirty, edge-case data that still conforms to the table schemas.

All rows, names and malformed files are synthetic. Frames cluster around 0 and 65,536 so that
runs, overlaps and numbering sequences cross cell and block boundaries.
"""

import json
import math
import random

from epochlab import study
from tests.support import at

BLOCK_BOUNDARY = 1 << 16
TRIPS = {trip: f"veh{trip % 3}_20240102_0930_{trip}" for trip in range(101, 107)}
SUBJECTS = {101: 1, 102: 1, 103: 2, 104: None, 105: 3}
START_FRAMES = [
    0,
    1,
    63,
    599,
    600,
    970,
    1199,
    BLOCK_BOUNDARY - 700,
    BLOCK_BOUNDARY - 599,
    BLOCK_BOUNDARY - 1,
    BLOCK_BOUNDARY,
    BLOCK_BOUNDARY + 1,
]
EDGE_CASE_LABELS = [
    None,
    "",
    "Road",
    " road",
    "road ",
    "NA",
    "mirrór",
    "\uffff",
    "\U0001f440",
    'a,"b"',
]
EDGE_CASE_NAMES = [
    "notes",
    "7",
    "_5",
    "101_-30",
    "x_glance_101_5",
    "101_0900",
    "101_" + "9" * 19,
]
EDGE_CASE_NAMES += ["ü 101_60"]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 200.0, 655.35]
EDGE_CASE_STEPS_US = [0, -9e7, 6e7, 6e7 + 1, 5e4, 9e10]
EDGE_CASE_CSV_CELLS = [
    "",
    "NA",
    '"NA"',
    '""',
    " 7 ",
    '" 8 "',
    "err",
    "12e2",
    "1200.0",
    "1.5",
    "-3",
    "1d",
]
EDGE_CASE_CSV_CELLS += [
    "0x1p3",
    '"a,""b"""',
    "é\u00a0",
    "\t",
    "99999999999",
    "1e30",
    "NaN",
]
DATASETS = [
    "glance_a",
    "glance_b",
    "b_glance",
    "steering control",
    "steeringcontrol",
    "Glance",
]
DATASETS += [None, "secondarytasks", "secondarytasks_with_glance"]
