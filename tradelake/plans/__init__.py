"""End-to-end batch compositions over a lake folder (see ``tradelake.plans.batch``)."""
