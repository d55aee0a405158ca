"""Five weeks of made-up wind farms with known patterns, and a sprinkling of odd rows.

Each complex has a daily wind cycle that peaks at one of four hours, plus slowly changing weather.
Its two plants feel the same wind, and it is curtailed mostly around noon.
"""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np

from tests.messy_inputs import NAN, write_inputs
from tests.support import core, reading, restriction

N_COMPLEXES = 8
START = datetime(2026, 1, 29)
N_SLOTS = 36 * 48

ODD_READINGS = [
    {"wind": None},
    {"wind": NAN},
    {"wind": 99.0},
    {"wind": 0.0, "flag": 1.0},
    {"flag": None},
    {"verified": NAN},
    {"instant": None},
    {"name": None},
    {"name": "-.-"},
    {"plant": "-"},
]


def peak_hour(complex_no: int) -> int:
    return complex_no % 4 * 6 + 3


def write_wind_farms(folder: Path) -> str:
    rng = np.random.default_rng(0)
    plants, complexes = [], []
    for number in range(N_COMPLEXES):
        name, weather = f"Farm {number}", 0.0
        for slot in range(N_SLOTS):
            instant = START + timedelta(minutes=30 * slot)
            weather = 0.97 * weather + rng.normal(0, 0.3)
            wind = 8 + 2 * np.cos((slot / 2 - peak_hour(number)) * np.pi / 12) + weather
            curtailed = rng.random() < (0.7 if 10 <= instant.hour < 14 else 0.03)
            complexes.append(
                restriction(instant, name=name, reason="ENE" if curtailed else None)
            )
            for plant in (2 * number, 2 * number + 1):
                own_wind = wind * (1 + plant % 2 / 10) + rng.normal(0, 0.2)
                output = 30 * min(own_wind / 12, 1) ** 3 * (0.5 if curtailed else 1)
                row = dict(
                    plant=plant,
                    instant=instant,
                    name=name,
                    wind=own_wind,
                    verified=output,
                )
                oddity = rng.choice(ODD_READINGS) if rng.random() < 0.02 else {}
                plants.append(reading(**row | oddity))

    complexes += [
        restriction(None),
        restriction(name=None),
        restriction("2026-03-02", name="New"),
    ]
    registry = [
        (core(plant), f"P{plant // 2}", None) for plant in range(2 * N_COMPLEXES)
    ]
    tables = {
        "plant_readings": plants + plants[::50],
        "complex_readings": complexes + complexes[::50],
        "plant_registry": registry,
    }
    return write_inputs(folder, tables)
