"""Registry of the predefined queries, keyed by name, for the CLI."""

import inspect

from wheelsdown.queries import (
    errors,
    evaluation,
    exploration,
    features,
    modelling,
    quality,
)
from wheelsdown.queries.guards import Query

QUERIES: dict[str, Query] = {
    name: member
    for module in (quality, exploration, features, modelling, evaluation, errors)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
