SELECT * FROM typed_deliveries
