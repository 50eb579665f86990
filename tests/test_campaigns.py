"""Tests for campaigns and repricing."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest

from tests import seed
from tests.rows import NOW, change, client, movement, parcel
from waybill.operators.campaigns import Offer


def discount_change(change_id, client_id, percent):
    old = client(client_id, personal_discount=Decimal("0.07"))
    new = client(client_id, personal_discount=percent and Decimal(percent))
    return change(change_id, "postal_clients", old, new)


def test_offer_rejects_rate_above_100_percent():
    with pytest.raises(ValueError, match="rate"):
        Offer(count=3, rate=Decimal(101))
