from bookend.cli import main

main()
