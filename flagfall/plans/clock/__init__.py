"""Clock usage and the effect of time pressure on move quality and results."""
