"""Configuration inventories built from saved REST responses of the appliance and a cloud dashboard."""
