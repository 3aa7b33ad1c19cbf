"""Marketing outputs of the purchase cycle model: statuses, prediction responses and campaign lists."""
