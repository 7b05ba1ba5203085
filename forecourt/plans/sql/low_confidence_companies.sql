-- The makers whose estimates carry a warning.
SELECT unnest(['Audi', 'BMW', 'Mercedes', 'Jaguar', 'Mini', 'Volvo', 'Land']) AS company
