"""Default reporting dates and run times for the queries. No query reads the system clock."""

from datetime import date, datetime

# The last day loaded into the stored star schema, and the last day of the landed extract.
STAR_AS_OF = date(2024, 2, 29)
EXTRACT_AS_OF = date(2024, 3, 31)

# Load times for the landed extract and the subsequent CSV delivery.
EXTRACT_RUN = datetime(2024, 4, 1, 2)
DELIVERY_RUN = datetime(2024, 4, 15, 2)
