"""Writers for the typed log, reports, profiles and stores."""
