"""What the jobs report about the rows they wrote."""

from __future__ import annotations

import json
import logging
import os
from podium.plans.topic import publish_results_topic

# Landing files made up for the test; the last bio line repeats the first.
BIO = ["athlete_id,name,sex,height,weight,country_noc,special_notes"] + [f"{n},Name {n},F,17{n % 10},60,ABC," for n in range(14)] + ["0,Name 0,F,170,60,ABC,"]
RESULTS = ["athlete_id,sport,medal", "1,Judo,Gold", "2,Judo,NA", "3,Row ing,"]


def test_published_records_are_reported(spark, sf0001, caplog):
    with caplog.at_level(logging.INFO):
        assert publish_results_topic(spark, sf0001, limit=7).count() == 7
    assert "published 7 records to athlete_event_results" in caplog.text
