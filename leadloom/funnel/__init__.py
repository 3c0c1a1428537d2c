"""The funnel models: staging, lead matching, journeys, facts and marts."""
