"""CLI command that prepares records for sharing outside the centre."""

from argparse import Namespace

from wardledger.cli.commands import OK, AddCommand
from wardledger.cli.settings import Settings
from wardledger.plans.sharing.release import release_visits


def register(add_command: AddCommand) -> None:
    """Register the ``release`` command."""
    add_command("release", release)


def release(settings: Settings, arguments: Namespace) -> int:
    """Export pseudonymized visits, suppressing patients whose profile group is below the minimum size."""
    tables = map(
        settings.store("release.source").read, ("visits", "patients", "facilities")
    )
    secret = settings.get("release.secret")
    min_group_size = settings.get("release.least_group", 5)
    print(
        f"{release_visits(*tables, settings.folder('release.output'), secret, min_group_size).count()} visits released"
    )
    return OK
