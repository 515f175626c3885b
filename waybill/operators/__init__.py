"""DataFrame -> DataFrame operators of the shipment event engine."""
