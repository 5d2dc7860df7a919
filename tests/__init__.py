"""Tests for the fleetledger library."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
