"""Register the shared pytest fixtures for all tests."""

import pytest

pytest.register_assert_rewrite("tests.support.comparing")
pytest_plugins = ["tests.support.fixtures"]
