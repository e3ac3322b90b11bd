"""campaignstar: email-campaign analytics on Spark.

Reads the user and campaign-event feeds, keeps star-schema dimensions
growing delivery by delivery, builds the event-level fact, scores campaigns
against their goals and breaks down the audience of successful campaigns.
"""

__version__ = "0.1.0"
